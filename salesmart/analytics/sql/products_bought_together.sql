WITH contents AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY customer_id, store_id, sale_date) AS basket,
           product_id
    FROM sales_fact
    WHERE customer_id IS NOT NULL AND store_id IS NOT NULL
      AND sale_date IS NOT NULL AND product_id IS NOT NULL
),
counted AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets FROM contents)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets_both,
       a.baskets AS baskets_a, b.baskets AS baskets_b,
       count(*)::DOUBLE * (SELECT max(basket) FROM contents) / (a.baskets * b.baskets) AS lift
FROM counted AS a JOIN counted AS b ON a.basket = b.basket AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.baskets, b.baskets
HAVING count(*) > 1
