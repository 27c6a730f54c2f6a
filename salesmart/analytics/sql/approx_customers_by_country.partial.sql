SELECT customer_country AS country_name, year(sale_date)::INTEGER AS year,
       month(sale_date)::INTEGER AS month, count(*) AS orders_cnt
FROM {marts/sales_customer_view}
WHERE customer_id IS NOT NULL AND sale_date IS NOT NULL
GROUP BY GROUPING SETS ((1, 2, 3), (1))
