WITH versions AS (
    SELECT 'customer' AS entity, sale_customer_id AS entity_id, customer_email AS ranked_by,
           COLUMNS('^customer_'), count(*) AS row_count
    FROM raw_sales GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'seller' AS entity, sale_seller_id AS entity_id, seller_email AS ranked_by,
           COLUMNS('^seller_'), count(*) AS row_count
    FROM raw_sales GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'product' AS entity, sale_product_id AS entity_id, product_name AS ranked_by,
           pet_category, COLUMNS('^product_'), count(*) AS row_count
    FROM (SELECT * EXCLUDE (product_quantity) FROM raw_sales) GROUP BY ALL
)
SELECT entity, entity_id, sum(row_count)::BIGINT AS row_count, count(*) AS versions,
       count(*) FILTER (WHERE place = 1) AS top_versions
FROM (
    SELECT *, rank() OVER (PARTITION BY entity, entity_id ORDER BY ranked_by DESC) AS place
    FROM versions
    WHERE entity_id IS NOT NULL
)
GROUP BY entity, entity_id
HAVING count(*) > 1
