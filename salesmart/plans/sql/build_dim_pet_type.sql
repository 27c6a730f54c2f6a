SELECT row_number() OVER (ORDER BY pet_type_name) AS pet_type_id, pet_type_name
FROM (SELECT DISTINCT customer_pet_type AS pet_type_name FROM raw_sales)
WHERE pet_type_name IS NOT NULL
