WITH entries AS (
    SELECT line_id, field_no, to_json(field_name) || ':' || coalesce(to_json(
        CASE WHEN field_name IN ('dateOfBirth', 'effectiveDate', 'terminationDate')
            THEN as_date(value) || 'T00:00:00.000Z' ELSE value END), 'null') AS entry
    FROM cells SEMI JOIN loaded USING (line_id)
)
SELECT line_id, '{' || string_agg(entry, ',' ORDER BY field_no) || '}' AS document
FROM entries GROUP BY line_id
