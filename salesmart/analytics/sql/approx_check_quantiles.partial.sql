SELECT year(sale_date)::INTEGER AS year, month(sale_date)::INTEGER AS month, count(*) AS priced_cnt
FROM sales_fact
WHERE total_price IS NOT NULL
GROUP BY ALL
