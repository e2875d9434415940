SELECT layout_id, field_name, CASE WHEN rule = 'optional' THEN 'optional' ELSE 'ignored' END AS reason,
    count(*) AS records, count(*) FILTER (would) AS would_fail,
    count(*) FILTER (would AND verdict != 'Reject') AS newly_rejected
FROM (SELECT *, failed OR (rule = 'optional' AND value = '') AS would FROM cells)
JOIN (SELECT line_id, verdict FROM records) USING (line_id)
WHERE rule = 'optional' OR reaction = 'Ignore' GROUP BY ALL
