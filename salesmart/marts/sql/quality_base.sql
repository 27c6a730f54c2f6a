SELECT product_id, name AS product_name, rating, reviews,
       sum(quantity)::BIGINT AS total_quantity_sold,
       sum(total_price)::DECIMAL(20, 2) AS total_revenue
FROM sales_fact LEFT JOIN dim_product USING (product_id)
GROUP BY ALL
