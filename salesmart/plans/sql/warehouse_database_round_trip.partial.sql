SELECT * EXCLUDE (sale_id) FROM sales_fact
