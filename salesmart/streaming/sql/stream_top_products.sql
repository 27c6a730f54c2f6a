SELECT * FROM {marts/product_top_10_sold}
