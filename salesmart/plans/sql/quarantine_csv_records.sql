WITH records AS {plans/csv_fields},
cells AS (
    SELECT file_id, record_no, unnest(fields) AS cell, generate_subscripts(fields, 1) AS place
    FROM records
),
misfits AS (
    SELECT file_id, record_no, arg_min(column_name, place) AS column_name,
           arg_min(if(kind = 'VARCHAR', 'length', 'type'), place) AS reason
    FROM cells JOIN {plans/raw_columns} USING (place)
    WHERE cell IS NOT NULL AND NOT CASE kind
        WHEN 'VARCHAR' THEN max_allowed IS NULL OR length(cell) <= max_allowed
        WHEN 'INTEGER' THEN regexp_full_match(cell, '-?[0-9]+')
            AND try_cast(cell AS INTEGER) IS NOT NULL
        WHEN 'BIGINT' THEN regexp_full_match(cell, '-?[0-9]+')
            AND try_cast(cell AS BIGINT) IS NOT NULL
        WHEN 'DECIMAL(10, 2)' THEN regexp_full_match(cell, '-?[0-9]+(\.[0-9][0-9]?)?')
            AND try_cast(cell AS DECIMAL(10, 2)) IS NOT NULL
        WHEN 'DECIMAL(3, 2)' THEN regexp_full_match(cell, '-?[0-9]+(\.[0-9][0-9]?)?')
            AND try_cast(cell AS DECIMAL(3, 2)) IS NOT NULL
        WHEN 'DATE' THEN regexp_full_match(cell, '[0-9][0-9]?/[0-9][0-9]?/[0-9]{4}')
            AND cell NOT LIKE '%/0000' AND try_strptime(cell, '%m/%d/%Y') IS NOT NULL
    END
    GROUP BY file_id, record_no
)
SELECT file_id, record_no, coalesce(reason, 'shape') AS reason, column_name, csv_text
FROM records LEFT JOIN misfits USING (file_id, record_no)
WHERE fields IS NULL OR misfits.reason IS NOT NULL
