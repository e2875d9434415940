SELECT log_level, regexp_replace(message, '[0-9]+', '#', 'g') AS template, count(*) AS entries,
    count(DISTINCT run_id) AS runs,
    count(DISTINCT run_id) FILTER (
        run_id IN (SELECT run_id FROM log_entries WHERE message LIKE 'run ended%')) AS runs_ended,
    min(logged_at) AS first_at, max(logged_at) AS last_at
FROM log_entries WHERE log_level IN ('WARNING', 'ERROR') GROUP BY log_level, template
