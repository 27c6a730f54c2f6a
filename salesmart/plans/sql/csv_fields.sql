-- Every data record with its unquoted fields, which are null unless there are 50 well-formed ones.
SELECT file_id, record_no, csv_text,
       CASE WHEN regexp_full_match(csv_text || ',', '(("([^"]|"")*"|[^,"\r\n]*),){50}') THEN [
           CASE WHEN cell[1] = '"' THEN replace(cell[2:-2], '""', '"') ELSE nullif(cell, '') END
           FOR cell IN regexp_extract_all(csv_text || ',', '("(?:[^"]|"")*"|[^,"\r\n]*),', 1)
       ] END AS fields
FROM raw_sales_csv
WHERE record_no <> 0
