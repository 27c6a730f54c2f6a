SELECT store_id, product_id, dim_store.name AS store_name, dim_product.name AS product_name,
       orders_cnt, total_quantity::BIGINT AS total_quantity, paid::DECIMAL(20, 2) AS total_revenue,
       paid::DOUBLE / nullif(sum(paid) OVER (PARTITION BY store_id), 0) AS share_of_store,
       paid::DOUBLE / nullif(sum(paid) OVER (PARTITION BY product_id), 0) AS share_of_product
FROM (
    SELECT store_id, product_id, count(*) AS orders_cnt, sum(quantity) AS total_quantity,
           sum(total_price) AS paid
    FROM sales_fact GROUP BY ALL
)
LEFT JOIN dim_store USING (store_id)
LEFT JOIN dim_product USING (product_id)
