SELECT row_number() OVER (ORDER BY product_category NULLS FIRST, pet_category NULLS FIRST)
           AS category_id,
       product_category, pet_category
FROM (SELECT DISTINCT product_category, pet_category FROM raw_sales)
WHERE coalesce(product_category, pet_category) IS NOT NULL
