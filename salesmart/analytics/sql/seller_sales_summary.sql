-- Whole-number division rounds halves away from zero exactly, which floating point does not.
SELECT seller_id, country_name, n AS orders_cnt, customers_cnt,
       paid::DECIMAL(20, 2) AS total_revenue,
       ((200 * paid + sign(paid) * n)::HUGEINT // (2 * nullif(n, 0)) * 0.01)::DECIMAL(20, 2)
           AS avg_check,
       rank() OVER (PARTITION BY country_name ORDER BY paid DESC NULLS LAST) AS country_rank
FROM (
    SELECT seller_id, country_name, count(sale_id) AS n,
           count(DISTINCT customer_id) AS customers_cnt, sum(total_price) AS paid
    FROM dim_seller
    LEFT JOIN dim_country USING (country_id)
    LEFT JOIN sales_fact USING (seller_id)
    GROUP BY ALL
)
