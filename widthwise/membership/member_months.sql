WITH covered_days AS (
    SELECT DISTINCT member_id, group_id, plan, unnest(generate_series(
        effective_date, least(last_day, DATE '2024-12-31'), INTERVAL 1 DAY))::DATE AS day
    FROM periods
)
SELECT date_trunc('month', day)::DATE AS cover_month, group_id, plan,
    count(DISTINCT member_id) AS members, count(*) AS member_days,
    count(*) / day(last_day(any_value(day))) AS member_months
FROM covered_days GROUP BY ALL
