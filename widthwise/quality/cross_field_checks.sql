SELECT line_id, check_name, sender, member_id
FROM (
    SELECT line_id, sender, member_id,
        termination_date < effective_date AS ends_before_start,
        effective_date < date_of_birth AS starts_before_birth,
        date_of_birth > received_at::DATE AS born_after_delivery,
        year(effective_date) - year(date_of_birth) > 120 AS implausible_age
    FROM loaded)
UNPIVOT (fails FOR check_name IN (
    ends_before_start, starts_before_birth, born_after_delivery, implausible_age))
WHERE fails
