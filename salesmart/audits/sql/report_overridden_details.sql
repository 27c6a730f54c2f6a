WITH compared AS (
    SELECT sale_total_price,
           sale_customer_id IS NOT NULL
               AND customer_country IS DISTINCT FROM first_value(customer_country) OVER customer
               AS customer_country,
           sale_customer_id IS NOT NULL
               AND customer_pet_type IS DISTINCT FROM first_value(customer_pet_type) OVER customer
               AS customer_pet_type,
           sale_seller_id IS NOT NULL
               AND seller_country IS DISTINCT FROM first_value(seller_country) OVER seller
               AS seller_country,
           sale_product_id IS NOT NULL
               AND product_category IS DISTINCT FROM first_value(product_category) OVER product
               AS product_category,
           sale_product_id IS NOT NULL
               AND pet_category IS DISTINCT FROM first_value(pet_category) OVER product
               AS pet_category,
           sale_product_id IS NOT NULL
               AND product_price IS DISTINCT FROM first_value(product_price) OVER product
               AS product_price,
           sale_product_id IS NOT NULL
               AND product_rating IS DISTINCT FROM first_value(product_rating) OVER product
               AS product_rating
    FROM raw_sales
    WINDOW customer AS (
        PARTITION BY sale_customer_id
        ORDER BY customer_email DESC, customer_first_name DESC, customer_last_name DESC,
                 customer_age DESC, customer_postal_code DESC, customer_pet_name DESC,
                 customer_pet_breed DESC, customer_country DESC, customer_pet_type DESC
    ), seller AS (
        PARTITION BY sale_seller_id
        ORDER BY seller_email DESC, seller_first_name DESC, seller_last_name DESC,
                 seller_postal_code DESC, seller_country DESC
    ), product AS (
        PARTITION BY sale_product_id
        ORDER BY product_name DESC, product_price DESC, product_weight DESC, product_color DESC,
                 product_size DESC, product_brand DESC, product_material DESC,
                 product_description DESC, product_rating DESC, product_reviews DESC,
                 product_release_date DESC, product_expiry_date DESC, product_category DESC,
                 pet_category DESC
    )
)
SELECT column_name, count(*) AS overridden_rows,
       coalesce(sum(sale_total_price), 0)::DECIMAL(20, 2) AS overridden_revenue
FROM (
    UNPIVOT compared ON COLUMNS(* EXCLUDE (sale_total_price)) INTO NAME column_name VALUE differs
)
WHERE differs
GROUP BY column_name
