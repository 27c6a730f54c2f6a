SELECT store_name, store_city, store_country,
       coalesce(
           stored_id,
           (SELECT coalesce(max(store_id), 0) FROM dim_store) + row_number() OVER (
               PARTITION BY stored_id IS NULL ORDER BY store_name, store_city, store_country
           )
       ) AS store_id,
       stored_id IS NULL AS is_new
FROM (
    SELECT store_name, store_city, store_country, min(store_id) AS stored_id
    FROM raw_sales LEFT JOIN {plans/stored_stores} USING (store_name, store_city, store_country)
    WHERE (store_name || store_city || store_country) IS NOT NULL
    GROUP BY ALL
)
