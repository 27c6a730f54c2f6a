SELECT if(known, store_city, NULL) AS city_name, if(known, store_country, NULL) AS country_name,
       sum(sale_total_price)::DECIMAL(20, 2) AS total_revenue
FROM (
    SELECT *, (store_name || store_city || store_country) IS NOT NULL AS known
    FROM {plans/load_raw_csv}
)
GROUP BY ALL
