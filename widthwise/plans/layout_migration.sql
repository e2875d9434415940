WITH owners AS (
    SELECT layout_id AS successor_id, position,
        min(field_no) FILTER (position - start_position BETWEEN 0 AND field_length - 1) AS field_no
    FROM first_fields JOIN (
        SELECT layout_id, unnest(range(1, max(start_position + field_length))) AS position
        FROM first_fields GROUP BY layout_id) USING (layout_id)
    GROUP BY ALL
),
migrated AS (
    SELECT line_id, successor_id,
        string_agg(rpad(coalesce(substring(value, position - start_position + 1, 1), ''), 1, ' '), ''
            ORDER BY position) AS new_line
    FROM feed_lines JOIN successions USING (layout_id) JOIN owners USING (successor_id)
    LEFT JOIN carried_cells USING (line_id, successor_id, field_no)
    GROUP BY ALL
)
SELECT line_id, successor_id, new_line,
    coalesce(list(field_name ORDER BY field_no) FILTER (length(value) > field_length), [])
        AS truncated_fields
FROM migrated JOIN carried_cells USING (line_id, successor_id) GROUP BY ALL
