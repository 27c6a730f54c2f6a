SELECT store_id, name AS store_name, city_name AS store_city,
       country_name AS store_country
FROM dim_store
LEFT JOIN dim_city USING (city_id)
LEFT JOIN dim_country USING (country_id)
