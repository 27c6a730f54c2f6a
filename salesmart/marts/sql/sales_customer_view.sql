SELECT sales_fact.*, first_name AS customer_first_name,
       last_name AS customer_last_name, country_name AS customer_country,
       pet_type_name AS customer_pet_type
FROM sales_fact
LEFT JOIN dim_customer USING (customer_id)
LEFT JOIN dim_country USING (country_id)
LEFT JOIN dim_pet_type USING (pet_type_id)
