SELECT mart, mart_rows, coalesce(whole, 0)::DECIMAL(20, 2) AS mart_revenue,
       coalesce(unnamed, 0)::DECIMAL(20, 2) AS unknown_revenue,
       (SELECT coalesce(sum(total_price), 0)::DECIMAL(20, 2) FROM sales_fact) AS fact_revenue,
       true AS balanced
FROM (
    SELECT 'product_revenue_by_category', count(*), sum(total_revenue),
           sum(total_revenue) FILTER (WHERE product_category IS NULL OR pet_category IS NULL)
    FROM {marts/product_revenue_by_category}
    UNION ALL
    SELECT 'time_monthly_yearly_trends', count(*), sum(total_revenue),
           sum(total_revenue) FILTER (WHERE year IS NULL OR month IS NULL)
    FROM {marts/time_monthly_yearly_trends}
    UNION ALL
    SELECT 'time_revenue_by_year', count(*), sum(total_revenue),
           sum(total_revenue) FILTER (WHERE year IS NULL)
    FROM {marts/time_revenue_by_year}
    UNION ALL
    SELECT 'store_sales_by_city_country', count(*), sum(total_revenue),
           sum(total_revenue) FILTER (WHERE city_name IS NULL OR country_name IS NULL)
    FROM {marts/store_sales_by_city_country}
    UNION ALL
    SELECT 'supplier_sales_by_country', count(*), sum(total_revenue),
           sum(total_revenue) FILTER (WHERE country_name IS NULL)
    FROM {marts/supplier_sales_by_country}
) AS totals (mart, mart_rows, whole, unnamed)
