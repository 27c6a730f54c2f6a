SELECT row_number() OVER (
           ORDER BY supplier_name, supplier_city NULLS FIRST, supplier_country NULLS FIRST
       ) AS supplier_id, *
FROM (SELECT DISTINCT supplier_name, supplier_city, supplier_country FROM raw_sales)
WHERE supplier_name IS NOT NULL
