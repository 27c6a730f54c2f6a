SELECT sale_seller_id AS seller_id, seller_first_name AS first_name, seller_last_name AS last_name,
       seller_email AS email, seller_postal_code AS postal_code, country_id, country_name
FROM raw_sales
LEFT JOIN {plans/build_dim_country} ON country_name = seller_country
WHERE sale_seller_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY sale_seller_id
    ORDER BY email DESC, first_name DESC, last_name DESC, postal_code DESC, country_name DESC
)
