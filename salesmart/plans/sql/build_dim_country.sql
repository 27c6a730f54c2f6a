SELECT row_number() OVER (ORDER BY country_name) AS country_id, country_name
FROM (
    SELECT DISTINCT unnest([customer_country, seller_country, store_country, supplier_country])
        AS country_name
    FROM raw_sales
)
WHERE country_name IS NOT NULL
