SELECT id, sale_date, sale_total_price, concat_ws(
    ',',
    if(customer_country IS NULL, 'customer_country', NULL),
    if(customer_pet_type IS NULL, 'customer_pet_type', NULL),
    if(seller_country IS NULL, 'seller_country', NULL),
    if(sale_customer_id IS NULL, 'sale_customer_id', NULL),
    if(sale_seller_id IS NULL, 'sale_seller_id', NULL),
    if(sale_product_id IS NULL, 'sale_product_id', NULL),
    if(store_city IS NULL, 'store_city', NULL),
    if(store_country IS NULL, 'store_country', NULL),
    if(supplier_city IS NULL, 'supplier_city', NULL),
    if(supplier_country IS NULL, 'supplier_country', NULL)
) AS null_columns
FROM raw_sales
WHERE null_columns <> ''
