SELECT column_name, max_allowed, max(length(cell))::INTEGER AS longest,
       count(*) FILTER (WHERE length(cell) > max_allowed) AS too_long_rows
FROM {plans/raw_columns}
LEFT JOIN (
    UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM raw_sales)
    ON COLUMNS(*) INTO NAME column_name VALUE cell
) USING (column_name)
WHERE max_allowed IS NOT NULL
GROUP BY column_name, max_allowed
