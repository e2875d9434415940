WITH days AS (
    SELECT layout_id,
        unnest(generate_series(min(received_at::DATE), max(received_at::DATE), INTERVAL 1 DAY))::DATE
            AS received_day
    FROM records GROUP BY layout_id
),
counts AS (
    SELECT layout_id, received_day, count(line_id) AS records,
        count(*) FILTER (verdict = 'Reject') AS rejected
    FROM days LEFT JOIN (SELECT *, received_at::DATE AS received_day FROM records)
        USING (layout_id, received_day)
    GROUP BY ALL
)
SELECT *, rejected / nullif(records, 0) AS reject_rate,
    sum(rejected) OVER week / nullif(sum(records) OVER week, 0) AS reject_rate_7d
FROM counts
WINDOW week AS (PARTITION BY layout_id ORDER BY received_day RANGE INTERVAL 6 DAY PRECEDING)
