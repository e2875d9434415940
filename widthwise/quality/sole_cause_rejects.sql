WITH causes AS (
    SELECT line_id, layout_id, field_name, count(*) OVER (PARTITION BY line_id) = 1 AS sole
    FROM cells WHERE violated AND reaction = 'Reject'
)
SELECT layout_id, field_name, count(*) AS rejected, count(*) FILTER (sole) AS sole_cause,
    count(DISTINCT nullif(member_id, '')) FILTER (sole) AS sole_cause_members,
    sole_cause / any_value(all_rejects) AS share_of_rejects
FROM causes JOIN records USING (line_id, layout_id)
JOIN (SELECT layout_id, count(DISTINCT line_id) AS all_rejects FROM causes GROUP BY ALL)
    USING (layout_id)
GROUP BY layout_id, field_name
