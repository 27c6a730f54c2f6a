SELECT year(sale_date)::INTEGER AS year, month(sale_date)::INTEGER AS month, count(*) AS orders_cnt,
       count(*) FILTER (WHERE delay > 0) AS late_cnt,
       coalesce(sum(total_price) FILTER (WHERE delay > 0), 0)::DECIMAL(20, 2) AS late_revenue,
       greatest(max(delay), 0)::INTEGER AS max_days_late
FROM (
    SELECT *, max(sale_date) OVER earlier - sale_date AS delay
    FROM sales_fact
    WHERE sale_date IS NOT NULL
    WINDOW earlier AS (ORDER BY sale_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
GROUP BY 1, 2
