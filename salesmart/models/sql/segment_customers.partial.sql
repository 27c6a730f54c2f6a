SELECT customer_id, (max(max(sale_date)) OVER () - max(sale_date))::INTEGER AS recency_days,
       count(*) AS orders_cnt, coalesce(sum(total_price), 0)::DECIMAL(20, 2) AS total_spent
FROM sales_fact
WHERE customer_id IS NOT NULL AND sale_date IS NOT NULL
GROUP BY customer_id
