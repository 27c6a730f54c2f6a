SELECT * FROM (
    SELECT 'product_top_10_sold',
           row_number() OVER (ORDER BY total_revenue DESC) AS place, total_revenue::DOUBLE
    FROM {marts/product_top_10_sold} QUALIFY place <= 10
    UNION ALL
    SELECT 'product_revenue_by_category',
           row_number() OVER (ORDER BY total_revenue DESC) AS place, total_revenue::DOUBLE
    FROM {marts/product_revenue_by_category} QUALIFY place <= 10
    UNION ALL
    SELECT 'product_rating_reviews',
           row_number() OVER (ORDER BY avg_rating DESC) AS place, avg_rating::DOUBLE
    FROM {marts/product_rating_reviews} QUALIFY place <= 10
    UNION ALL
    SELECT 'customer_top_10_total_spent',
           row_number() OVER (ORDER BY total_spent DESC) AS place, total_spent::DOUBLE
    FROM {marts/customer_top_10_total_spent} QUALIFY place <= 10
    UNION ALL
    SELECT 'customer_distribution_by_country',
           row_number() OVER (ORDER BY customers_cnt DESC) AS place, customers_cnt::DOUBLE
    FROM {marts/customer_distribution_by_country}
    UNION ALL
    SELECT 'customer_avg_check',
           row_number() OVER (ORDER BY avg_check DESC) AS place, avg_check::DOUBLE
    FROM {marts/customer_avg_check} QUALIFY place <= 10
    UNION ALL
    SELECT 'time_monthly_yearly_trends',
           row_number() OVER (ORDER BY year, month) AS place, orders_cnt::DOUBLE
    FROM {marts/time_monthly_yearly_trends}
    UNION ALL
    SELECT 'time_revenue_by_year',
           row_number() OVER (ORDER BY year) AS place, total_revenue::DOUBLE
    FROM {marts/time_revenue_by_year}
    UNION ALL
    SELECT 'time_avg_order_by_month',
           row_number() OVER (ORDER BY year, month) AS place, avg_order_value::DOUBLE
    FROM {marts/time_avg_order_by_month}
    UNION ALL
    SELECT 'store_top_5_revenue',
           row_number() OVER (ORDER BY total_revenue DESC) AS place, total_revenue::DOUBLE
    FROM {marts/store_top_5_revenue}
    UNION ALL
    SELECT 'store_sales_by_city_country',
           row_number() OVER (ORDER BY total_revenue DESC) AS place, total_revenue::DOUBLE
    FROM {marts/store_sales_by_city_country} QUALIFY place <= 10
    UNION ALL
    SELECT 'store_avg_check',
           row_number() OVER (ORDER BY avg_check DESC) AS place, avg_check::DOUBLE
    FROM {marts/store_avg_check} QUALIFY place <= 10
    UNION ALL
    SELECT 'supplier_top_5_revenue',
           row_number() OVER (ORDER BY total_revenue DESC) AS place, total_revenue::DOUBLE
    FROM {marts/supplier_top_5_revenue}
    UNION ALL
    SELECT 'supplier_avg_product_price',
           row_number() OVER (ORDER BY avg_product_price DESC) AS place, avg_product_price::DOUBLE
    FROM {marts/supplier_avg_product_price} QUALIFY place <= 10
    UNION ALL
    SELECT 'supplier_sales_by_country',
           row_number() OVER (ORDER BY total_revenue DESC) AS place, total_revenue::DOUBLE
    FROM {marts/supplier_sales_by_country}
    UNION ALL
    SELECT 'quality_extreme_ratings',
           NULL AS place, rating::DOUBLE
    FROM {marts/quality_extreme_ratings}
    UNION ALL
    SELECT 'quality_rating_sales_corr',
           NULL AS place, rating_sales_corr::DOUBLE
    FROM {marts/quality_rating_sales_corr}
    UNION ALL
    SELECT 'quality_top_reviews',
           row_number() OVER (ORDER BY reviews_count DESC) AS place, reviews_count::DOUBLE
    FROM {marts/quality_top_reviews}
) AS answers (mart, row_no, measure)
