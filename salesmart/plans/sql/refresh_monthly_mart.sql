-- Whole-number division rounds halves away from zero exactly, which floating point does not.
SELECT year, month, paid::DECIMAL(20, 2) AS total_revenue, orders_cnt,
       ((2000000 * paid + sign(paid) * n)::HUGEINT // (2 * nullif(n, 0)))::DOUBLE / 1e6
           AS avg_order_value,
       refreshed
FROM (
    SELECT year(sale_date)::INTEGER AS year, month(sale_date)::INTEGER AS month,
           sum(total_price) AS paid, count(*) AS orders_cnt, count(total_price) AS n,
           bool_or(delivered) AS refreshed
    FROM (
        SELECT sale_date, total_price, false AS delivered FROM sales_fact
        UNION ALL
        SELECT sale_date, sale_total_price, true FROM raw_sales
    )
    GROUP BY ALL
)
