SELECT if(known, supplier_name, NULL) AS supplier_name, if(known, supplier_city, NULL) AS city_name,
       if(known, supplier_country, NULL) AS country_name, count(*) AS orders_cnt,
       sum(sale_total_price)::DECIMAL(20, 2) AS total_revenue
FROM (
    SELECT *, (supplier_name || supplier_city || supplier_country) IS NOT NULL AS known
    FROM raw_sales
)
GROUP BY 1, 2, 3
