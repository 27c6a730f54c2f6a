SELECT customer_id, pet_type_id
FROM dim_customer SEMI JOIN sales_fact USING (customer_id)
