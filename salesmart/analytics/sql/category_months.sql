SELECT product_category, date_trunc('month', sale_date)::DATE AS first_day,
       sum(total_price)::DECIMAL(20, 2) AS total_revenue
FROM {marts/sales_product_view}
WHERE sale_date IS NOT NULL
GROUP BY ALL
