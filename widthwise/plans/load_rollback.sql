WITH withdrawn AS (
    SELECT file_id FROM feed_files AS listed
    WHERE declared_lines != (SELECT count(*) FROM feed_lines WHERE file_id = listed.file_id)
),
served AS (
    SELECT member_id, line_id AS old_line_id FROM loaded WHERE member_id != ''
    QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY file_date DESC, received_at DESC, line_id DESC) = 1
),
remaining AS (
    SELECT *, count(*) OVER (PARTITION BY member_id) AS silver_rows FROM loaded ANTI JOIN withdrawn USING (file_id)
    QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY file_date DESC, received_at DESC, line_id DESC) = 1
)
SELECT member_id, old_line_id, line_id, group_id, plan, effective_date, termination_date,
    CASE WHEN line_id IS NULL THEN 'removed' WHEN line_id = old_line_id THEN 'kept' ELSE 'restored' END AS action,
    coalesce(silver_rows, 0) AS silver_rows
FROM served LEFT JOIN remaining USING (member_id)
