SELECT *, false AS is_new FROM dim_seller
UNION ALL
SELECT seller_id, first_name, last_name, email, postal_code, dim_country.country_id, true
FROM {plans/build_dim_seller}
LEFT JOIN dim_country USING (country_name)
WHERE seller_id NOT IN (SELECT seller_id FROM dim_seller)
