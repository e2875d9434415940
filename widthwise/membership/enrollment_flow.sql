WITH months AS (
    SELECT unnest(generate_series(
        date_trunc('month', min(span_start)), DATE '2024-12-01', INTERVAL 1 MONTH))::DATE AS cover_month
    FROM spans
),
numbered AS (
    SELECT *, span_start = min(span_start) OVER (PARTITION BY member_id) AS is_first FROM spans
)
SELECT cover_month,
    count(*) FILTER (is_first AND date_trunc('month', span_start) = cover_month) AS joined,
    count(*) FILTER (NOT is_first AND date_trunc('month', span_start) = cover_month) AS returned,
    count(*) FILTER (date_trunc('month', span_end + 1) = cover_month) AS departed,
    count(*) FILTER (last_day(cover_month) BETWEEN span_start AND span_end) AS members_at_end
FROM months, numbered GROUP BY cover_month
