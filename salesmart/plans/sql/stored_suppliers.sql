SELECT supplier_id, name AS supplier_name, city_name AS supplier_city,
       country_name AS supplier_country
FROM dim_supplier
LEFT JOIN dim_city USING (city_id)
LEFT JOIN dim_country USING (country_id)
