SELECT 'sales_fact' AS table_name, count(*) AS row_count FROM raw_sales
UNION ALL SELECT 'dim_country', count(*) FROM {plans/build_dim_country}
UNION ALL SELECT 'dim_city', count(*) FROM {plans/build_dim_city}
UNION ALL SELECT 'dim_pet_type', count(*) FROM {plans/build_dim_pet_type}
UNION ALL SELECT 'dim_category', count(*) FROM {plans/build_dim_category}
UNION ALL SELECT 'dim_customer', count(*) FROM {plans/build_dim_customer}
UNION ALL SELECT 'dim_seller', count(*) FROM {plans/build_dim_seller}
UNION ALL SELECT 'dim_product', count(*) FROM {plans/build_dim_product}
UNION ALL SELECT 'dim_store', count(*) FROM {plans/build_dim_store}
UNION ALL SELECT 'dim_supplier', count(*) FROM {plans/build_dim_supplier}
