WITH monthly AS (
    SELECT *, [group_id, plan, address1, country, effective_date::VARCHAR, termination_date::VARCHAR]
        AS state
    FROM loaded WHERE member_id != ''
    QUALIFY row_number() OVER (
        PARTITION BY member_id, file_date ORDER BY received_at DESC, line_id DESC) = 1
),
changes AS (
    SELECT * FROM monthly
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY member_id ORDER BY file_date)
)
SELECT member_id, row_number() OVER in_order::INT AS version_no, group_id, plan, address1, country,
    effective_date, termination_date, file_date AS valid_from,
    lead(file_date) OVER in_order AS valid_to
FROM changes WINDOW in_order AS (PARTITION BY member_id ORDER BY file_date)
