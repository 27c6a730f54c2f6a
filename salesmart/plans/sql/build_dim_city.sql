SELECT row_number() OVER (ORDER BY city_name, country_name NULLS FIRST) AS city_id,
       city_name, country_id, country_name
FROM (
    SELECT store_city AS city_name, store_country AS country_name FROM raw_sales
    UNION
    SELECT supplier_city, supplier_country FROM raw_sales
)
LEFT JOIN {plans/build_dim_country} USING (country_name)
WHERE city_name IS NOT NULL
