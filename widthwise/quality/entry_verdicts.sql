WITH entry_values AS (
    SELECT entry_id, replace(column_name, '_', '') AS folded_name, trim(text, ' ') AS value
    FROM (SELECT entry_id, $members FROM member_entries)
        UNPIVOT (text FOR column_name IN ($members))
),
entry_cells AS (
    SELECT entry.entry_id, field.*, $fails AND reaction != 'Ignore' AS violated
    FROM member_entries AS entry JOIN first_fields AS field USING (layout_id)
    LEFT JOIN entry_values
        ON entry_values.entry_id = entry.entry_id AND folded_name = lower(field_name)
)
SELECT entry_id, layout_id,
    coalesce(list(field_name ORDER BY field_no) FILTER (violated), []) AS failed_fields,
    coalesce(arg_max(reaction_code, field_no) FILTER (violated), '') AS validation_status,
    $verdict AS reaction_type
FROM entry_cells GROUP BY entry_id, layout_id
