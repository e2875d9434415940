WITH repeated AS (
    SELECT *, [$named_members] AS columns FROM records WHERE member_id != ''
    QUALIFY count(*) OVER (PARTITION BY file_id, member_id) > 1
),
differing AS (
    SELECT file_id, member_id, list(name ORDER BY name) AS names
    FROM (
        SELECT file_id, member_id, entry.name
        FROM (SELECT file_id, member_id, unnest(columns) AS entry FROM repeated)
        GROUP BY ALL HAVING count(DISTINCT entry) > 1)
    GROUP BY ALL
)
SELECT file_id, member_id, count(*) AS records,
    count(*) FILTER (verdict != 'Reject') AS loaded_records, min(line_no) AS first_line_no,
    count(DISTINCT columns) AS versions, coalesce(any_value(names), []) AS differing_columns
FROM repeated LEFT JOIN differing USING (file_id, member_id) GROUP BY file_id, member_id
