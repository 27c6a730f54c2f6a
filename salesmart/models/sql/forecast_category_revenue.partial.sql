WITH months AS {analytics/category_months},
tested AS (
    SELECT product_category, unnest(generate_series(
               last_month - INTERVAL 5 MONTH, last_month::TIMESTAMP, INTERVAL 1 MONTH
           ))::DATE AS first_day
    FROM (SELECT *, max(first_day) OVER () AS last_month FROM months) AS dated
    GROUP BY product_category, last_month
    HAVING min(dated.first_day) < last_month - INTERVAL 5 MONTH
)
SELECT tested.product_category, year(tested.first_day)::INTEGER AS year,
       month(tested.first_day)::INTEGER AS month,
       coalesce(total_revenue, 0)::DECIMAL(20, 2) AS actual_revenue
FROM tested
LEFT JOIN months
    ON months.product_category IS NOT DISTINCT FROM tested.product_category
    AND months.first_day = tested.first_day
