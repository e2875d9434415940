WITH files AS (
    SELECT file_id, count(line_id) AS lines, count(line_id) - count(is_loaded) AS bad_lines,
        declared_lines, folder
    FROM feed_files FULL JOIN feed_lines USING (file_id)
    LEFT JOIN (SELECT line_id, true AS is_loaded FROM loaded) USING (line_id)
    GROUP BY ALL
)
SELECT file_id, lines, bad_lines, declared_lines,
    CASE WHEN folder IS NULL THEN 'unlisted' WHEN lines = 0 THEN 'empty'
        WHEN declared_lines != lines THEN 'count_mismatch'
        WHEN 5 * bad_lines > lines THEN 'too_many_bad' ELSE 'pass' END AS decision,
    CASE WHEN decision = 'pass' THEN lines - bad_lines ELSE 0 END AS published_rows
FROM files
