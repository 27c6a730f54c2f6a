SELECT id, sale_date, sale_customer_id, sale_product_id, sale_total_price, copies,
       (sale_total_price * (copies - 1))::DECIMAL(20, 2) AS excess_revenue
FROM (SELECT *, count(*) AS copies FROM raw_sales GROUP BY ALL)
WHERE copies > 1
