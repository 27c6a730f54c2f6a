SELECT sales_fact.*, name AS supplier_name,
       city_name AS supplier_city, country_name AS supplier_country
FROM sales_fact
LEFT JOIN dim_supplier USING (supplier_id)
LEFT JOIN dim_city USING (city_id)
LEFT JOIN dim_country USING (country_id)
