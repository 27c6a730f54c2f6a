SELECT dense_rank() OVER (
           ORDER BY store_name, store_city NULLS FIRST, store_country NULLS FIRST
       ) AS store_id,
       store_name AS name, store_location AS location, store_state AS state,
       store_phone AS phone, store_email AS email, city_id, city_name, country_name
FROM raw_sales
LEFT JOIN {plans/build_dim_city} ON city_name = store_city AND country_name = store_country
WHERE store_name IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY store_name, store_city, store_country
    ORDER BY email DESC, location DESC, state DESC, phone DESC
)
