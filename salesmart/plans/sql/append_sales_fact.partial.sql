SELECT *,
       CASE
           WHEN customer_id IS NOT NULL
               AND customer_id NOT IN (SELECT customer_id FROM dim_customer) THEN 'held'
           WHEN seller_id IS NOT NULL
               AND seller_id NOT IN (SELECT seller_id FROM dim_seller) THEN 'held'
           WHEN product_id IS NOT NULL
               AND product_id NOT IN (SELECT product_id FROM dim_product) THEN 'held'
           ELSE 'loaded'
       END AS status
FROM {streaming/stream_sales_fact}
