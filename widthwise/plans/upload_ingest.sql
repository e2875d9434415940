WITH verdicts AS (
    SELECT upload_id, line_no, $verdict AS verdict, count(*) FILTER (violated) AS violations
    FROM upload_cells GROUP BY upload_id, line_no
)
SELECT upload_id,
    CASE WHEN text IS NULL THEN 'undecodable' WHEN record_type_no IS NULL THEN 'no_layout'
        ELSE 'ingested' END AS outcome,
    count(line_no) AS lines,
    count(*) FILTER (verdict = 'Load') AS load_count,
    count(*) FILTER (verdict = 'Report') AS report_count,
    count(*) FILTER (verdict = 'Reject') AS reject_count,
    coalesce(sum(violations), 0)::BIGINT AS violations
FROM upload_texts LEFT JOIN upload_types USING (upload_id) LEFT JOIN verdicts USING (upload_id)
GROUP BY upload_id, outcome
