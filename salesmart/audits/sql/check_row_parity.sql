WITH joined AS (
    SELECT line, any_value(sale_total_price) AS price, count(*) AS copies,
           sum(sale_total_price) AS inflated
    FROM (SELECT row_number() OVER () AS line, * FROM raw_sales)
    LEFT JOIN {plans/stored_stores} USING (store_name, store_city, store_country)
    LEFT JOIN {plans/stored_suppliers} USING (supplier_name, supplier_city, supplier_country)
    GROUP BY line
)
SELECT count(*) AS raw_rows, coalesce(sum(copies), 0)::BIGINT AS joined_rows,
       count(*) FILTER (WHERE copies > 1) AS fanned_rows,
       sum(price)::DECIMAL(20, 2) AS raw_revenue, sum(inflated)::DECIMAL(20, 2) AS joined_revenue,
       joined_rows = raw_rows AS passed
FROM joined
