SELECT 'sales_fact' AS table_name, (SELECT count(*) FROM sales_fact) AS rows_before,
       count(*) AS rows_added
FROM raw_sales
UNION ALL SELECT 'dim_country', (SELECT count(*) FROM dim_country), count(*) FROM (
    SELECT country_name FROM {plans/build_dim_country}
    EXCEPT
    SELECT country_name FROM dim_country
)
UNION ALL SELECT 'dim_city', (SELECT count(*) FROM dim_city), count(*) FROM (
    SELECT city_name, country_name FROM {plans/build_dim_city}
    EXCEPT
    SELECT city_name, country_name FROM dim_city LEFT JOIN dim_country USING (country_id)
)
UNION ALL SELECT 'dim_pet_type', (SELECT count(*) FROM dim_pet_type), count(*) FROM (
    SELECT pet_type_name FROM {plans/build_dim_pet_type}
    EXCEPT
    SELECT pet_type_name FROM dim_pet_type
)
UNION ALL SELECT 'dim_category', (SELECT count(*) FROM dim_category), count(*) FROM (
    SELECT product_category, pet_category FROM {plans/build_dim_category}
    EXCEPT
    SELECT product_category, pet_category FROM dim_category
)
UNION ALL SELECT 'dim_customer', (SELECT count(*) FROM dim_customer), count(*) FROM (
    SELECT customer_id FROM {plans/build_dim_customer}
    EXCEPT
    SELECT customer_id FROM dim_customer
)
UNION ALL SELECT 'dim_seller', (SELECT count(*) FROM dim_seller), count(*) FROM (
    SELECT seller_id FROM {plans/build_dim_seller}
    EXCEPT
    SELECT seller_id FROM dim_seller
)
UNION ALL SELECT 'dim_product', (SELECT count(*) FROM dim_product), count(*) FROM (
    SELECT product_id FROM {plans/build_dim_product}
    EXCEPT
    SELECT product_id FROM dim_product
)
UNION ALL SELECT 'dim_store', (SELECT count(*) FROM dim_store), count(*) FROM (
    SELECT name, if((city_name || country_name) IS NULL, [], [city_name, country_name])
    FROM {plans/build_dim_store}
    EXCEPT
    SELECT name, if((city_name || country_name) IS NULL, [], [city_name, country_name])
    FROM dim_store LEFT JOIN dim_city USING (city_id) LEFT JOIN dim_country USING (country_id)
)
UNION ALL SELECT 'dim_supplier', (SELECT count(*) FROM dim_supplier), count(*) FROM (
    SELECT name, if((city_name || country_name) IS NULL, [], [city_name, country_name])
    FROM {plans/build_dim_supplier}
    EXCEPT
    SELECT name, if((city_name || country_name) IS NULL, [], [city_name, country_name])
    FROM dim_supplier LEFT JOIN dim_city USING (city_id) LEFT JOIN dim_country USING (country_id)
)
