SELECT DISTINCT * FROM raw_sales
