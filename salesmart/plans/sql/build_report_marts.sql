SELECT * FROM (
    SELECT 'product_top_10_sold', count(*), sum(total_revenue)::DOUBLE
    FROM {marts/product_top_10_sold}
    UNION ALL
    SELECT 'product_revenue_by_category', count(*), sum(total_revenue)::DOUBLE
    FROM {marts/product_revenue_by_category}
    UNION ALL
    SELECT 'product_rating_reviews', count(*), sum(reviews_count)::DOUBLE
    FROM {marts/product_rating_reviews}
    UNION ALL
    SELECT 'customer_top_10_total_spent', count(*), sum(total_spent)::DOUBLE
    FROM {marts/customer_top_10_total_spent}
    UNION ALL
    SELECT 'customer_distribution_by_country', count(*), sum(customers_cnt)::DOUBLE
    FROM {marts/customer_distribution_by_country}
    UNION ALL
    SELECT 'customer_avg_check', count(*), sum(avg_check)::DOUBLE
    FROM {marts/customer_avg_check}
    UNION ALL
    SELECT 'time_monthly_yearly_trends', count(*), sum(orders_cnt)::DOUBLE
    FROM {marts/time_monthly_yearly_trends}
    UNION ALL
    SELECT 'time_revenue_by_year', count(*), sum(total_revenue)::DOUBLE
    FROM {marts/time_revenue_by_year}
    UNION ALL
    SELECT 'time_avg_order_by_month', count(*), sum(avg_order_value)::DOUBLE
    FROM {marts/time_avg_order_by_month}
    UNION ALL
    SELECT 'store_top_5_revenue', count(*), sum(total_revenue)::DOUBLE
    FROM {marts/store_top_5_revenue}
    UNION ALL
    SELECT 'store_sales_by_city_country', count(*), sum(total_revenue)::DOUBLE
    FROM {marts/store_sales_by_city_country}
    UNION ALL
    SELECT 'store_avg_check', count(*), sum(avg_check)::DOUBLE
    FROM {marts/store_avg_check}
    UNION ALL
    SELECT 'supplier_top_5_revenue', count(*), sum(total_revenue)::DOUBLE
    FROM {marts/supplier_top_5_revenue}
    UNION ALL
    SELECT 'supplier_avg_product_price', count(*), sum(avg_product_price)::DOUBLE
    FROM {marts/supplier_avg_product_price}
    UNION ALL
    SELECT 'supplier_sales_by_country', count(*), sum(total_revenue)::DOUBLE
    FROM {marts/supplier_sales_by_country}
    UNION ALL
    SELECT 'quality_extreme_ratings', count(*), sum(rating)::DOUBLE
    FROM {marts/quality_extreme_ratings}
    UNION ALL
    SELECT 'quality_rating_sales_corr', count(*), sum(rating_sales_corr)::DOUBLE
    FROM {marts/quality_rating_sales_corr}
    UNION ALL
    SELECT 'quality_top_reviews', count(*), sum(reviews_count)::DOUBLE
    FROM {marts/quality_top_reviews}
) AS totals (mart, row_count, control_total)
