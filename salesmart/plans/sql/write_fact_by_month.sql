SELECT year(sale_date)::INTEGER AS year, month(sale_date)::INTEGER AS month, count(*) AS orders_cnt,
       sum(quantity)::BIGINT AS total_quantity, sum(total_price)::DECIMAL(20, 2) AS total_revenue,
       min(sale_id) AS min_sale_id, max(sale_id) AS max_sale_id
FROM sales_fact
GROUP BY ALL
