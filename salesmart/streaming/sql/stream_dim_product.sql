SELECT * EXCLUDE (category_id, product_category, pet_category) FROM {plans/build_dim_product}
