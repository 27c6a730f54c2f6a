-- Whole-number division rounds halves away from zero exactly, which floating point does not.
SELECT year, month, paid::DECIMAL(20, 2) AS total_revenue, orders_cnt,
       ((2000000 * paid + sign(paid) * n)::HUGEINT // (2 * nullif(n, 0)))::DOUBLE / 1e6
           AS avg_order_value
FROM (
    SELECT year(sale_date)::INTEGER AS year, month(sale_date)::INTEGER AS month,
           sum(sale_total_price) AS paid, count(*) AS orders_cnt, count(sale_total_price) AS n
    FROM raw_sales
    GROUP BY ALL
)
