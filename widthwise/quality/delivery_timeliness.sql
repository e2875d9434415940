WITH files AS (SELECT *, date_trunc('month', file_date)::DATE AS roster_month FROM feed_files),
months AS (
    SELECT sender, unnest(generate_series(
        min(roster_month), (SELECT max(roster_month) FROM files), INTERVAL 1 MONTH))::DATE
        AS roster_month
    FROM files GROUP BY sender
)
SELECT sender, roster_month, count(file_id) AS files, min(received_at) AS first_received_at,
    (first_received_at::DATE - roster_month)::INT AS delay_days,
    CASE WHEN count(file_id) = 0 THEN 'missing'
        WHEN first_received_at::DATE > last_day(roster_month) THEN 'late'
        ELSE 'on_time' END AS outcome
FROM months LEFT JOIN files USING (sender, roster_month) GROUP BY sender, roster_month
