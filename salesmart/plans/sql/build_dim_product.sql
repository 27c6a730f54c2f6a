SELECT sale_product_id AS product_id, product_name AS name, product_price AS price,
       product_weight AS weight, product_color AS color, product_size AS size,
       product_brand AS brand, product_material AS material, product_description AS description,
       product_rating AS rating, product_reviews AS reviews, product_release_date AS release_date,
       product_expiry_date AS expiry_date, category.*
FROM raw_sales AS sale
LEFT JOIN {plans/build_dim_category} AS category
    ON category.product_category = sale.product_category
    AND category.pet_category = sale.pet_category
WHERE sale_product_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY sale_product_id
    ORDER BY name DESC, price DESC, weight DESC, color DESC, size DESC, brand DESC, material DESC,
             description DESC, rating DESC, reviews DESC, release_date DESC, expiry_date DESC,
             sale.product_category DESC, sale.pet_category DESC
)
