WITH runs AS (
    SELECT run_id,
        arg_min(logged_at, line_no) FILTER (message LIKE 'run started%') AS started_at,
        arg_min(logged_at, line_no) FILTER (message LIKE 'layout read%') AS layout,
        arg_min(logged_at, line_no) FILTER (message LIKE 'bronze written%') AS bronze,
        arg_min(logged_at, line_no) FILTER (message LIKE 'silver written%') AS silver,
        arg_min(logged_at, line_no) FILTER (message LIKE 'gold written%') AS gold,
        arg_min(logged_at, line_no) FILTER (message LIKE 'export finished%') AS exported,
        bool_or(log_level = 'ERROR') AS failed, bool_or(message LIKE 'run ended%') AS ended
    FROM (SELECT DISTINCT run_id FROM run_logs) LEFT JOIN log_entries USING (run_id) GROUP BY run_id
)
SELECT run_id, started_at, epoch_ms(bronze) - epoch_ms(layout) AS bronze_ms,
    epoch_ms(silver) - epoch_ms(bronze) AS silver_ms, epoch_ms(gold) - epoch_ms(silver) AS gold_ms,
    epoch_ms(exported) - epoch_ms(gold) AS export_ms,
    CASE WHEN failed THEN 'failed' WHEN ended THEN 'finished' ELSE 'broken_off' END AS outcome
FROM runs
