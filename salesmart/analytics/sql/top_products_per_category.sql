SELECT product_category, pet_category,
       (row_number() OVER (
           PARTITION BY product_category, pet_category
           ORDER BY sum(quantity) DESC NULLS LAST, product_id NULLS FIRST
       ))::INTEGER AS place,
       product_id, product_name, sum(quantity)::BIGINT AS total_quantity,
       sum(total_price)::DECIMAL(20, 2) AS total_revenue
FROM {marts/sales_product_view}
GROUP BY product_category, pet_category, product_id, product_name
QUALIFY place <= 10
