SELECT sale_date, sale_customer_id AS customer_id, sale_seller_id AS seller_id, supplier_id,
       store_id, sale_product_id AS product_id, sale_quantity AS quantity,
       sale_total_price AS total_price,
       store.name AS store_name, store.city_name AS store_city,
       store.country_name AS store_country, supplier.name AS supplier_name,
       supplier.city_name AS supplier_city, supplier.country_name AS supplier_country
FROM raw_sales AS sale
LEFT JOIN {plans/build_dim_store} AS store
    ON store.name = sale.store_name
    AND store.city_name = sale.store_city
    AND store.country_name = sale.store_country
LEFT JOIN {plans/build_dim_supplier} AS supplier
    ON supplier.name = sale.supplier_name
    AND supplier.city_name = sale.supplier_city
    AND supplier.country_name = sale.supplier_country
