WITH shapes AS (
    SELECT *, CASE WHEN trim(line_text, ' ') = '' THEN 'blank'
        WHEN length(line_text) < layout_width THEN 'short'
        WHEN length(line_text) = layout_width THEN 'exact'
        WHEN trim(substring(line_text, layout_width + 1), ' ') = '' THEN 'padded'
        ELSE 'overflow' END AS shape
    FROM feed_lines JOIN (
        SELECT layout_id, max(start_position + field_length - 1) AS layout_width
        FROM first_fields GROUP BY ALL) USING (layout_id)
)
SELECT file_id, layout_id, layout_width,
    count(*) FILTER (shape = 'blank') AS blank_lines, count(*) FILTER (shape = 'short') AS short_lines,
    count(*) FILTER (shape = 'exact') AS exact_lines,
    count(*) FILTER (shape = 'padded') AS padded_lines,
    count(*) FILTER (shape = 'overflow') AS overflow_lines,
    count(*) FILTER (regexp_matches(line_text, '[^ -~]')) AS unusual_lines,
    min(length(line_text))::INT AS min_length, max(length(line_text))::INT AS max_length
FROM shapes GROUP BY ALL
