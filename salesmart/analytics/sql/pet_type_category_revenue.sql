SELECT *,
       total_revenue::DOUBLE
           / nullif(sum(total_revenue) OVER (PARTITION BY pet_type_name), 0)::DOUBLE
           AS revenue_share
FROM (
    SELECT customer_pet_type AS pet_type_name, pet_category,
           sum(sale.total_price)::DECIMAL(20, 2) AS total_revenue,
           count(DISTINCT sale.customer_id) AS customers_cnt
    FROM {marts/sales_customer_view} AS sale
    JOIN {marts/sales_product_view} USING (sale_id)
    GROUP BY ALL
)
