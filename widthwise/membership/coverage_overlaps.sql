SELECT a.enrollment_id AS enrollment_id_a, b.enrollment_id AS enrollment_id_b, member_id,
    greatest(a.effective_date, b.effective_date) AS overlap_start,
    least(a.last_day, b.last_day) AS overlap_end,
    (overlap_end - overlap_start + 1)::INT AS overlap_days,
    a.plan IS NOT DISTINCT FROM b.plan AS same_plan
FROM periods AS a JOIN periods AS b USING (member_id)
WHERE a.enrollment_id < b.enrollment_id AND overlap_start <= overlap_end
