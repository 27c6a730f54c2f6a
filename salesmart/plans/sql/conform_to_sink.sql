WITH mart AS {marts/product_rating_reviews}
SELECT 'keep' AS policy, * FROM mart
UNION ALL
SELECT 'fill', coalesce(product_id, 0), coalesce(product_name, ''), coalesce(avg_rating, 0),
       coalesce(reviews_count, 0)
FROM mart
UNION ALL
SELECT 'fail', * FROM mart
WHERE NOT EXISTS (
    SELECT * FROM mart
    WHERE product_id IS NULL OR product_name IS NULL OR avg_rating IS NULL OR reviews_count IS NULL
)
