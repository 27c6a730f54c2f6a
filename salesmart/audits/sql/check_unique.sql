SELECT * FROM (
    SELECT 'dim_country', min(country_id), max(country_id), count(*) FROM dim_country
    WHERE country_name IS NOT NULL
    GROUP BY country_name
    UNION ALL
    SELECT 'dim_pet_type', min(pet_type_id), max(pet_type_id), count(*) FROM dim_pet_type
    WHERE pet_type_name IS NOT NULL
    GROUP BY pet_type_name
    UNION ALL
    SELECT 'dim_city', min(city_id), max(city_id), count(*) FROM dim_city
    WHERE city_name IS NOT NULL AND country_id IS NOT NULL
    GROUP BY city_name, country_id
    UNION ALL
    SELECT 'dim_category', min(category_id), max(category_id), count(*) FROM dim_category
    WHERE product_category IS NOT NULL AND pet_category IS NOT NULL
    GROUP BY product_category, pet_category
    UNION ALL
    SELECT 'dim_store', min(store_id), max(store_id), count(*) FROM dim_store
    WHERE name IS NOT NULL AND city_id IS NOT NULL
    GROUP BY name, city_id
    UNION ALL
    SELECT 'dim_supplier', min(supplier_id), max(supplier_id), count(*) FROM dim_supplier
    WHERE name IS NOT NULL AND city_id IS NOT NULL
    GROUP BY name, city_id
) AS found (table_name, first_id, last_id, row_count)
WHERE row_count > 1
