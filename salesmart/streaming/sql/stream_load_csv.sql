SELECT file_id, coalesce(loaded_rows, 0) AS loaded_rows,
       coalesce(rejected_rows, 0) AS rejected_rows, total_revenue
FROM (SELECT DISTINCT file_id FROM raw_sales_csv)
LEFT JOIN (
    SELECT file_id, count(*) AS loaded_rows, sum(sale_total_price)::DECIMAL(20, 2) AS total_revenue
    FROM {plans/good_csv_records}
    GROUP BY ALL
) USING (file_id)
LEFT JOIN (
    SELECT file_id, count(*) AS rejected_rows FROM {plans/quarantine_csv_records} GROUP BY ALL
) USING (file_id)
