SELECT sales_fact.*, name AS store_name,
       city_name AS store_city, country_name AS store_country
FROM sales_fact
LEFT JOIN dim_store USING (store_id)
LEFT JOIN dim_city USING (city_id)
LEFT JOIN dim_country USING (country_id)
