SELECT sales_fact.*, name AS product_name,
       price AS product_price, rating, reviews, product_category, pet_category
FROM sales_fact
LEFT JOIN dim_product USING (product_id)
LEFT JOIN dim_category USING (category_id)
