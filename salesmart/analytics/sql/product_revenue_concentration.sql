SELECT product_id, total_revenue, row_number() OVER league AS place,
       (sum(total_revenue) OVER league)::DECIMAL(20, 2) AS running_revenue,
       running_revenue::DOUBLE / nullif(sum(total_revenue) OVER (), 0)::DOUBLE AS running_share
FROM (
    SELECT product_id, coalesce(sum(total_price), 0)::DECIMAL(20, 2) AS total_revenue
    FROM sales_fact
    WHERE product_id IS NOT NULL
    GROUP BY ALL
)
WINDOW league AS (ORDER BY total_revenue DESC, product_id)
