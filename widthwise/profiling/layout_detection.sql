WITH checks AS (
    SELECT file_id, line_id, field.layout_id, reaction, $cut AS value, $fails AS violated
    FROM unread, first_fields AS field WHERE rule != 'optional' AND reaction != 'Ignore'
)
SELECT file_id, layout_id AS best_layout_id, count(DISTINCT line_id) AS lines,
    count(*) FILTER (violated) / count(*) AS violation_rate,
    lines - count(DISTINCT line_id) FILTER (violated AND reaction = 'Reject') AS loadable_lines
FROM checks GROUP BY file_id, layout_id
QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY violation_rate, layout_id) = 1
