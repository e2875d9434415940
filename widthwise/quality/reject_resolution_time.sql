WITH firsts AS (
    SELECT *, min(received_at) FILTER (verdict = 'Reject')
        OVER (PARTITION BY sender, member_id) AS first_rejected_at
    FROM records WHERE member_id != ''
),
resolved AS (
    SELECT *, min(received_at) FILTER (verdict != 'Reject' AND received_at > first_rejected_at)
        OVER (PARTITION BY sender, member_id) AS resolved_at
    FROM firsts WHERE first_rejected_at IS NOT NULL
)
SELECT sender, member_id, first_rejected_at, resolved_at,
    count(*) FILTER (verdict = 'Reject' AND coalesce(received_at < resolved_at, true))
        AS rejected_records,
    (resolved_at::DATE - first_rejected_at::DATE)::INT AS days_to_resolve
FROM resolved GROUP BY sender, member_id, first_rejected_at, resolved_at
