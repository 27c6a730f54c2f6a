SELECT dense_rank() OVER (
           ORDER BY supplier_name, supplier_city NULLS FIRST, supplier_country NULLS FIRST
       ) AS supplier_id,
       supplier_name AS name, supplier_contact AS contact, supplier_email AS email,
       supplier_phone AS phone, supplier_address AS address, city_id, city_name, country_name
FROM raw_sales
LEFT JOIN {plans/build_dim_city} ON city_name = supplier_city AND country_name = supplier_country
WHERE supplier_name IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY supplier_name, supplier_city, supplier_country
    ORDER BY email DESC, contact DESC, phone DESC, address DESC
)
