SELECT survivor_id AS store_id, name, city_id, count(DISTINCT stores.store_id) AS merged_rows,
       count(sale_id) AS orders_cnt, sum(total_price)::DECIMAL(20, 2) AS total_revenue
FROM (
    SELECT store_id, name, city_id,
           CASE
               WHEN name IS NULL OR city_id IS NULL THEN store_id
               ELSE min(store_id) OVER (PARTITION BY name, city_id)
           END AS survivor_id
    FROM dim_store
) AS stores
LEFT JOIN sales_fact ON sales_fact.store_id = stores.store_id
GROUP BY 1, 2, 3
