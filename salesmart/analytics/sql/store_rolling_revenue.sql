-- Whole-number division rounds halves away from zero exactly, which floating point does not.
SELECT store_id, sale_date, day_revenue::DECIMAL(20, 2) AS day_revenue,
       paid::DECIMAL(20, 2) AS revenue_30d, n AS orders_30d,
       ((200 * paid + sign(paid) * n)::HUGEINT // (2 * n) * 0.01)::DECIMAL(20, 2) AS avg_check_30d
FROM (
    SELECT DISTINCT store_id, sale_date,
           sum(total_price) OVER (PARTITION BY store_id, sale_date) AS day_revenue,
           sum(total_price) OVER recent AS paid, count(*) OVER recent AS n
    FROM sales_fact
    WHERE sale_date IS NOT NULL
    WINDOW recent AS (PARTITION BY store_id ORDER BY sale_date RANGE INTERVAL 29 DAYS PRECEDING)
)
