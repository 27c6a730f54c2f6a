SELECT year, country_name, product_category, grouping(year) = 1 AS all_years,
       grouping(country_name) = 1 AS all_countries,
       grouping(product_category) = 1 AS all_categories,
       sum(total_price)::DECIMAL(20, 2) AS total_revenue, count(*) AS orders_cnt,
       count(DISTINCT customer_id) AS customers_cnt
FROM (SELECT *, year(sale_date)::INTEGER AS year FROM sales_fact)
LEFT JOIN dim_store USING (store_id)
LEFT JOIN dim_city USING (city_id)
LEFT JOIN dim_country USING (country_id)
LEFT JOIN dim_product USING (product_id)
LEFT JOIN dim_category USING (category_id)
GROUP BY CUBE (year, country_name, product_category)
HAVING count(*) > 0
