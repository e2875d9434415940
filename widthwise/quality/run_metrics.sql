SELECT layout_id, file_date, count(*) AS lines_read,
    count(*) FILTER (verdict = 'Load') AS load_count,
    count(*) FILTER (verdict = 'Report') AS report_count,
    count(*) FILTER (verdict = 'Reject') AS reject_count,
    count(*) FILTER (verdict IS NULL) AS unread_count,
    coalesce(sum(violations), 0)::BIGINT AS violations, reject_count / lines_read AS reject_rate
FROM feed_lines LEFT JOIN (SELECT line_id, verdict, violations FROM records) USING (line_id)
GROUP BY layout_id, file_date
