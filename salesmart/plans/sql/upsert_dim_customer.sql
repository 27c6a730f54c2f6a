WITH changed AS (
    SELECT candidate.* EXCLUDE (country_id, pet_type_id),
           if(earlier.customer_id IS NULL, 'inserted', 'updated') AS action
    FROM {plans/build_dim_customer} AS candidate
    LEFT JOIN dim_customer AS earlier ON earlier.customer_id = candidate.customer_id
    WHERE earlier.customer_id IS NULL
       OR candidate.email > earlier.email
       OR (candidate.email IS NOT NULL AND earlier.email IS NULL)
)
SELECT * FROM changed
UNION ALL
SELECT dim_customer.* EXCLUDE (country_id, pet_type_id), country_name, pet_type_name, 'kept'
FROM dim_customer
LEFT JOIN dim_country USING (country_id)
LEFT JOIN dim_pet_type USING (pet_type_id)
WHERE customer_id NOT IN (SELECT customer_id FROM changed)
