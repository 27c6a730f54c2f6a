WITH days AS (
    SELECT sale_product_id AS product_id, sale_date, max(product_price) AS price, count(*) AS n
    FROM raw_sales
    WHERE sale_product_id IS NOT NULL AND sale_date IS NOT NULL AND product_price IS NOT NULL
    GROUP BY ALL
),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY sale_date)
              - row_number() OVER (PARTITION BY product_id, price ORDER BY sale_date) AS run
    FROM days
)
SELECT product_id, min(sale_date) AS valid_from,
       lead(min(sale_date)) OVER (PARTITION BY product_id ORDER BY min(sale_date)) AS valid_to,
       price, sum(n)::BIGINT AS orders_cnt
FROM runs
GROUP BY product_id, price, run
