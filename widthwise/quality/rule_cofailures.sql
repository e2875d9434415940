WITH failures AS (
    SELECT line_id, layout_id, field_no, field_name,
        count(*) OVER (PARTITION BY layout_id, field_no) AS failed
    FROM cells WHERE violated
)
SELECT layout_id, a.field_name AS field_a, b.field_name AS field_b, count(*) AS both_failed,
    a.failed AS a_failed, b.failed AS b_failed, count(*) * total / (a.failed * b.failed) AS lift
FROM failures AS a JOIN failures AS b USING (line_id, layout_id)
JOIN (SELECT layout_id, count(*) AS total FROM records GROUP BY ALL) USING (layout_id)
WHERE a.field_no < b.field_no
GROUP BY layout_id, field_a, field_b, a_failed, b_failed, total
