-- The export format: position, name, type and declared length of each column.
SELECT * FROM (VALUES
    (1, 'id', 'BIGINT', NULL),
    (2, 'customer_first_name', 'VARCHAR', 100),
    (3, 'customer_last_name', 'VARCHAR', 100),
    (4, 'customer_age', 'INTEGER', NULL),
    (5, 'customer_email', 'VARCHAR', 100),
    (6, 'customer_country', 'VARCHAR', 100),
    (7, 'customer_postal_code', 'VARCHAR', 20),
    (8, 'customer_pet_type', 'VARCHAR', 50),
    (9, 'customer_pet_name', 'VARCHAR', 100),
    (10, 'customer_pet_breed', 'VARCHAR', 100),
    (11, 'seller_first_name', 'VARCHAR', 100),
    (12, 'seller_last_name', 'VARCHAR', 100),
    (13, 'seller_email', 'VARCHAR', 100),
    (14, 'seller_country', 'VARCHAR', 100),
    (15, 'seller_postal_code', 'VARCHAR', 20),
    (16, 'product_name', 'VARCHAR', 200),
    (17, 'product_category', 'VARCHAR', 100),
    (18, 'product_price', 'DECIMAL(10, 2)', NULL),
    (19, 'product_quantity', 'INTEGER', NULL),
    (20, 'sale_date', 'DATE', NULL),
    (21, 'sale_customer_id', 'BIGINT', NULL),
    (22, 'sale_seller_id', 'BIGINT', NULL),
    (23, 'sale_product_id', 'BIGINT', NULL),
    (24, 'sale_quantity', 'INTEGER', NULL),
    (25, 'sale_total_price', 'DECIMAL(10, 2)', NULL),
    (26, 'store_name', 'VARCHAR', 200),
    (27, 'store_location', 'VARCHAR', 200),
    (28, 'store_city', 'VARCHAR', 100),
    (29, 'store_state', 'VARCHAR', 100),
    (30, 'store_country', 'VARCHAR', 100),
    (31, 'store_phone', 'VARCHAR', 50),
    (32, 'store_email', 'VARCHAR', 100),
    (33, 'pet_category', 'VARCHAR', 100),
    (34, 'product_weight', 'DECIMAL(10, 2)', NULL),
    (35, 'product_color', 'VARCHAR', 50),
    (36, 'product_size', 'VARCHAR', 50),
    (37, 'product_brand', 'VARCHAR', 100),
    (38, 'product_material', 'VARCHAR', 100),
    (39, 'product_description', 'VARCHAR', NULL),
    (40, 'product_rating', 'DECIMAL(3, 2)', NULL),
    (41, 'product_reviews', 'INTEGER', NULL),
    (42, 'product_release_date', 'DATE', NULL),
    (43, 'product_expiry_date', 'DATE', NULL),
    (44, 'supplier_name', 'VARCHAR', 200),
    (45, 'supplier_contact', 'VARCHAR', 200),
    (46, 'supplier_email', 'VARCHAR', 100),
    (47, 'supplier_phone', 'VARCHAR', 50),
    (48, 'supplier_address', 'VARCHAR', NULL),
    (49, 'supplier_city', 'VARCHAR', 100),
    (50, 'supplier_country', 'VARCHAR', 100)
) AS declared (place, column_name, kind, max_allowed)
