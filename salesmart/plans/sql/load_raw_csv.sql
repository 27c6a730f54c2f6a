SELECT * EXCLUDE (file_id)
FROM {plans/good_csv_records}
WHERE file_id NOT IN (SELECT file_id FROM {plans/quarantine_csv_records})
