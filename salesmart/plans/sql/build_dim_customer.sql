SELECT sale_customer_id AS customer_id, customer_first_name AS first_name,
       customer_last_name AS last_name, customer_age AS age, customer_email AS email,
       customer_postal_code AS postal_code, customer_pet_name AS pet_name,
       customer_pet_breed AS pet_breed, country_id, pet_type_id, country_name, pet_type_name
FROM raw_sales
LEFT JOIN {plans/build_dim_country} ON country_name = customer_country
LEFT JOIN {plans/build_dim_pet_type} ON pet_type_name = customer_pet_type
WHERE sale_customer_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY sale_customer_id
    ORDER BY email DESC, first_name DESC, last_name DESC, age DESC, postal_code DESC,
             pet_name DESC, pet_breed DESC, country_name DESC, pet_type_name DESC
)
