SELECT sale_date, sale_customer_id AS customer_id, sale_seller_id AS seller_id, supplier_id,
       store_id, sale_product_id AS product_id, sale_quantity AS quantity,
       sale_total_price AS total_price
FROM raw_sales
LEFT JOIN (
    SELECT store_name, store_city, store_country, min(store_id) AS store_id
    FROM {plans/stored_stores}
    GROUP BY ALL
) USING (store_name, store_city, store_country)
LEFT JOIN (
    SELECT supplier_name, supplier_city, supplier_country, min(supplier_id) AS supplier_id
    FROM {plans/stored_suppliers}
    GROUP BY ALL
) USING (supplier_name, supplier_city, supplier_country)
