WITH suspects AS (
    SELECT file_id, layout_id, count(*) AS lines, count(*) FILTER (verdict != 'Reject') AS loaded_lines
    FROM records GROUP BY ALL HAVING loaded_lines < lines / 2
),
checks AS (
    SELECT suspects.*, line_id, field.layout_id AS candidate, reaction, $cut AS value, $fails AS violated
    FROM suspects JOIN feed_lines USING (file_id, layout_id), first_fields AS field
    WHERE rule != 'optional' AND reaction != 'Ignore'
)
SELECT file_id, layout_id, candidate AS best_layout_id, lines, loaded_lines,
    lines - count(DISTINCT line_id) FILTER (violated AND reaction = 'Reject') AS loadable_lines
FROM checks GROUP BY file_id, layout_id, candidate, lines, loaded_lines
HAVING loadable_lines > lines / 2
QUALIFY row_number() OVER (
    PARTITION BY file_id, layout_id ORDER BY count(*) FILTER (violated) / count(*), candidate) = 1
