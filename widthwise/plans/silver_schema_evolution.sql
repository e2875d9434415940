SELECT lower(field_name) AS column_name, min(file_date) AS first_file_date,
    (SELECT count(*) FROM loaded) - count(stored) AS null_rows,
    count(*) FILTER (stored = '') AS empty_rows,
    count(*) FILTER (stored != '') AS filled_rows
FROM (
    SELECT field_name, file_date,
        CASE WHEN lower(field_name) IN ('dateofbirth', 'effectivedate', 'terminationdate')
            THEN (as_date(value))::VARCHAR ELSE value END AS stored
    FROM cells SEMI JOIN loaded USING (line_id))
GROUP BY column_name
