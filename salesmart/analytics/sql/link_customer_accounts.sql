WITH RECURSIVE uses AS (
    SELECT DISTINCT sale_customer_id AS customer_id,
           nullif(translate(
               trim(customer_email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
           ), '') AS email
    FROM raw_sales
    WHERE sale_customer_id IS NOT NULL
),
links AS (
    SELECT DISTINCT a.customer_id AS one, b.customer_id AS other
    FROM uses AS a JOIN uses AS b USING (email)
),
reached (customer_id, member) AS (
    SELECT customer_id, customer_id FROM uses
    UNION
    SELECT customer_id, other FROM reached JOIN links ON member = one
)
SELECT customer_id, min(member) AS group_id, count(*) AS group_size
FROM reached
GROUP BY customer_id
