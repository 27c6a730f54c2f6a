SELECT * FROM (
    SELECT 'sales_fact', 'customer_id', count(*), count(*) - count(child.customer_id),
           count(child.customer_id) - count(parent.customer_id),
           (SELECT count(*) FROM dim_customer ANTI JOIN sales_fact USING (customer_id))
    FROM sales_fact AS child LEFT JOIN dim_customer AS parent USING (customer_id)
    UNION ALL
    SELECT 'sales_fact', 'seller_id', count(*), count(*) - count(child.seller_id),
           count(child.seller_id) - count(parent.seller_id),
           (SELECT count(*) FROM dim_seller ANTI JOIN sales_fact USING (seller_id))
    FROM sales_fact AS child LEFT JOIN dim_seller AS parent USING (seller_id)
    UNION ALL
    SELECT 'sales_fact', 'supplier_id', count(*), count(*) - count(child.supplier_id),
           count(child.supplier_id) - count(parent.supplier_id),
           (SELECT count(*) FROM dim_supplier ANTI JOIN sales_fact USING (supplier_id))
    FROM sales_fact AS child LEFT JOIN dim_supplier AS parent USING (supplier_id)
    UNION ALL
    SELECT 'sales_fact', 'store_id', count(*), count(*) - count(child.store_id),
           count(child.store_id) - count(parent.store_id),
           (SELECT count(*) FROM dim_store ANTI JOIN sales_fact USING (store_id))
    FROM sales_fact AS child LEFT JOIN dim_store AS parent USING (store_id)
    UNION ALL
    SELECT 'sales_fact', 'product_id', count(*), count(*) - count(child.product_id),
           count(child.product_id) - count(parent.product_id),
           (SELECT count(*) FROM dim_product ANTI JOIN sales_fact USING (product_id))
    FROM sales_fact AS child LEFT JOIN dim_product AS parent USING (product_id)
    UNION ALL
    SELECT 'dim_customer', 'country_id', count(*), count(*) - count(child.country_id),
           count(child.country_id) - count(parent.country_id),
           (SELECT count(*) FROM dim_country ANTI JOIN dim_customer USING (country_id))
    FROM dim_customer AS child LEFT JOIN dim_country AS parent USING (country_id)
    UNION ALL
    SELECT 'dim_customer', 'pet_type_id', count(*), count(*) - count(child.pet_type_id),
           count(child.pet_type_id) - count(parent.pet_type_id),
           (SELECT count(*) FROM dim_pet_type ANTI JOIN dim_customer USING (pet_type_id))
    FROM dim_customer AS child LEFT JOIN dim_pet_type AS parent USING (pet_type_id)
    UNION ALL
    SELECT 'dim_seller', 'country_id', count(*), count(*) - count(child.country_id),
           count(child.country_id) - count(parent.country_id),
           (SELECT count(*) FROM dim_country ANTI JOIN dim_seller USING (country_id))
    FROM dim_seller AS child LEFT JOIN dim_country AS parent USING (country_id)
    UNION ALL
    SELECT 'dim_city', 'country_id', count(*), count(*) - count(child.country_id),
           count(child.country_id) - count(parent.country_id),
           (SELECT count(*) FROM dim_country ANTI JOIN dim_city USING (country_id))
    FROM dim_city AS child LEFT JOIN dim_country AS parent USING (country_id)
    UNION ALL
    SELECT 'dim_store', 'city_id', count(*), count(*) - count(child.city_id),
           count(child.city_id) - count(parent.city_id),
           (SELECT count(*) FROM dim_city ANTI JOIN dim_store USING (city_id))
    FROM dim_store AS child LEFT JOIN dim_city AS parent USING (city_id)
    UNION ALL
    SELECT 'dim_supplier', 'city_id', count(*), count(*) - count(child.city_id),
           count(child.city_id) - count(parent.city_id),
           (SELECT count(*) FROM dim_city ANTI JOIN dim_supplier USING (city_id))
    FROM dim_supplier AS child LEFT JOIN dim_city AS parent USING (city_id)
    UNION ALL
    SELECT 'dim_product', 'category_id', count(*), count(*) - count(child.category_id),
           count(child.category_id) - count(parent.category_id),
           (SELECT count(*) FROM dim_category ANTI JOIN dim_product USING (category_id))
    FROM dim_product AS child LEFT JOIN dim_category AS parent USING (category_id)
) AS links (table_name, column_name, row_count, null_rows, orphan_rows, unused_parents)
