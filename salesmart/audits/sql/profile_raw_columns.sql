SELECT column_name, (SELECT count(*) FROM raw_sales) AS row_count,
       (SELECT count(*) FROM raw_sales) - coalesce(sum(held), 0)::BIGINT AS null_rows,
       coalesce(max(held) FILTER (WHERE cell = ''), 0) AS empty_rows,
       count(cell) AS distinct_values,
       first(cell ORDER BY number, cell) AS min_value,
       last(cell ORDER BY number, cell) AS max_value,
       first(cell ORDER BY held DESC, number, cell) AS top_value,
       coalesce(max(held), 0) AS top_rows
FROM (
    SELECT *, if(kind IN ('VARCHAR', 'DATE'), NULL, try_cast(cell AS DECIMAL(38, 2))) AS number
    FROM {plans/raw_columns}
    LEFT JOIN (
        SELECT column_name, cell, count(*) AS held
        FROM (
            UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM raw_sales)
            ON COLUMNS(*) INTO NAME column_name VALUE cell
        )
        GROUP BY ALL
    ) USING (column_name)
)
GROUP BY column_name
