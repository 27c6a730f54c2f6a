WITH months AS {analytics/category_months}
SELECT this.product_category, year(this.first_day)::INTEGER AS year,
       month(this.first_day)::INTEGER AS month, this.total_revenue,
       (this.total_revenue - month_ago.total_revenue)::DECIMAL(20, 2) AS month_change,
       (this.total_revenue - year_ago.total_revenue)::DECIMAL(20, 2) AS year_change,
       (sum(this.total_revenue) OVER (
           PARTITION BY this.product_category, year(this.first_day) ORDER BY this.first_day
       ))::DECIMAL(20, 2) AS ytd_revenue
FROM months AS this
LEFT JOIN months AS month_ago
    ON month_ago.product_category IS NOT DISTINCT FROM this.product_category
    AND month_ago.first_day = this.first_day - INTERVAL 1 MONTH
LEFT JOIN months AS year_ago
    ON year_ago.product_category IS NOT DISTINCT FROM this.product_category
    AND year_ago.first_day = this.first_day - INTERVAL 1 YEAR
