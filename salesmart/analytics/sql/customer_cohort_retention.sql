WITH sales AS (
    SELECT *,
           date_trunc('month', min(sale_date) OVER (PARTITION BY customer_id))::DATE AS cohort_month
    FROM sales_fact
    WHERE customer_id IS NOT NULL AND sale_date IS NOT NULL
)
SELECT cohort_month, date_diff('month', cohort_month, sale_date)::INTEGER AS months_since,
       count(DISTINCT customer_id) AS customers_cnt, cohort_size,
       sum(total_price)::DECIMAL(20, 2) AS total_revenue
FROM sales
JOIN (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM sales GROUP BY ALL
) USING (cohort_month)
GROUP BY ALL
