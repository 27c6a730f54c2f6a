SELECT product.* EXCLUDE (customer_id, seller_id, supplier_id, store_id, product_id),
       customer_first_name, customer_last_name, customer_country, customer_pet_type,
       last_name AS seller_last_name, country_name AS seller_country,
       store_name, store_city, store_country, supplier_name, supplier_city, supplier_country
FROM sales_fact
LEFT JOIN dim_seller USING (seller_id)
LEFT JOIN dim_country USING (country_id)
JOIN {marts/sales_product_view} AS product USING (sale_id)
JOIN {marts/sales_customer_view} USING (sale_id)
JOIN {marts/sales_store_view} USING (sale_id)
JOIN {marts/sales_supplier_view} USING (sale_id)
