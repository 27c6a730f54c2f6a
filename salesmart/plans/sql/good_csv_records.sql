SELECT
    file_id,
    try_cast(fields[1] AS BIGINT) AS id,
    fields[2] AS customer_first_name,
    fields[3] AS customer_last_name,
    try_cast(fields[4] AS INTEGER) AS customer_age,
    fields[5] AS customer_email,
    fields[6] AS customer_country,
    fields[7] AS customer_postal_code,
    fields[8] AS customer_pet_type,
    fields[9] AS customer_pet_name,
    fields[10] AS customer_pet_breed,
    fields[11] AS seller_first_name,
    fields[12] AS seller_last_name,
    fields[13] AS seller_email,
    fields[14] AS seller_country,
    fields[15] AS seller_postal_code,
    fields[16] AS product_name,
    fields[17] AS product_category,
    try_cast(fields[18] AS DECIMAL(10, 2)) AS product_price,
    try_cast(fields[19] AS INTEGER) AS product_quantity,
    try_strptime(fields[20], '%m/%d/%Y')::DATE AS sale_date,
    try_cast(fields[21] AS BIGINT) AS sale_customer_id,
    try_cast(fields[22] AS BIGINT) AS sale_seller_id,
    try_cast(fields[23] AS BIGINT) AS sale_product_id,
    try_cast(fields[24] AS INTEGER) AS sale_quantity,
    try_cast(fields[25] AS DECIMAL(10, 2)) AS sale_total_price,
    fields[26] AS store_name,
    fields[27] AS store_location,
    fields[28] AS store_city,
    fields[29] AS store_state,
    fields[30] AS store_country,
    fields[31] AS store_phone,
    fields[32] AS store_email,
    fields[33] AS pet_category,
    try_cast(fields[34] AS DECIMAL(10, 2)) AS product_weight,
    fields[35] AS product_color,
    fields[36] AS product_size,
    fields[37] AS product_brand,
    fields[38] AS product_material,
    fields[39] AS product_description,
    try_cast(fields[40] AS DECIMAL(3, 2)) AS product_rating,
    try_cast(fields[41] AS INTEGER) AS product_reviews,
    try_strptime(fields[42], '%m/%d/%Y')::DATE AS product_release_date,
    try_strptime(fields[43], '%m/%d/%Y')::DATE AS product_expiry_date,
    fields[44] AS supplier_name,
    fields[45] AS supplier_contact,
    fields[46] AS supplier_email,
    fields[47] AS supplier_phone,
    fields[48] AS supplier_address,
    fields[49] AS supplier_city,
    fields[50] AS supplier_country
FROM {plans/csv_fields}
ANTI JOIN {plans/quarantine_csv_records} USING (file_id, record_no)
