WITH chosen AS (
    SELECT * FROM periods WHERE plan != ''
    QUALIFY row_number() OVER (
        PARTITION BY member_id, effective_date ORDER BY loaded_at DESC, enrollment_id DESC) = 1
),
neighbours AS (
    SELECT member_id, year(effective_date)::INT AS switch_year, lag(plan) OVER in_order AS from_plan,
        plan AS to_plan, effective_date - lag(last_day) OVER in_order AS days_apart
    FROM chosen WINDOW in_order AS (PARTITION BY member_id ORDER BY effective_date)
)
SELECT switch_year, from_plan, to_plan, count(*) AS switches, count(DISTINCT member_id) AS members,
    count(*) FILTER (days_apart > 1) AS after_gap,
    count(*) / sum(count(*)) OVER (PARTITION BY switch_year, from_plan) AS share
FROM neighbours WHERE from_plan != to_plan GROUP BY switch_year, from_plan, to_plan
