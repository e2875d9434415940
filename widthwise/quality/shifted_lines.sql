WITH trials AS (
    SELECT line_id, file_id, layout_id, shift::INT AS shift,
        CASE WHEN shift > 0 THEN original[shift + 1:] ELSE repeat(' ', -shift) || original END
            AS line_text
    FROM (SELECT line_id, file_id, layout_id, line_text AS original FROM records WHERE verdict = 'Reject'),
        range(-3, 4) AS shifts(shift)
    WHERE shift < 0 OR (shift > 0 AND left(original, shift) = repeat(' ', shift))
),
checked AS (
    SELECT *, $cut AS value, $fails AND reaction != 'Ignore' AS violated
    FROM trials JOIN first_fields USING (layout_id)
)
SELECT line_id, file_id, layout_id, shift, line_text AS new_line, $verdict AS reaction_type
FROM checked GROUP BY line_id, file_id, layout_id, shift, line_text HAVING reaction_type != 'Reject'
QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY abs(shift), shift DESC) = 1
