SELECT column_name, missing_id, count(*) AS row_count, min(sale_date) AS first_sale_date
FROM (
    SELECT 'sale_customer_id', sale_customer_id, sale_date
    FROM raw_sales ANTI JOIN dim_customer ON customer_id = sale_customer_id
    UNION ALL
    SELECT 'sale_seller_id', sale_seller_id, sale_date
    FROM raw_sales ANTI JOIN dim_seller ON seller_id = sale_seller_id
    UNION ALL
    SELECT 'sale_product_id', sale_product_id, sale_date
    FROM raw_sales ANTI JOIN dim_product ON product_id = sale_product_id
) AS unmatched (column_name, missing_id, sale_date)
WHERE missing_id IS NOT NULL
GROUP BY ALL
