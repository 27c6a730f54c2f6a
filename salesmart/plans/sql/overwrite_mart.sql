-- Whole-number division rounds halves away from zero exactly, which floating point does not.
SELECT customer_id,
       ((200 * paid + sign(paid) * n)::HUGEINT // (2 * n) * 0.01)::DECIMAL(20, 2) AS avg_check
FROM (
    SELECT sale_customer_id AS customer_id, sum(sale_total_price) AS paid, count(*) AS n
    FROM raw_sales
    GROUP BY ALL
)
