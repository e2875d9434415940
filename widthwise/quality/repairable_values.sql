WITH offending AS (SELECT *, regexp_replace(value, '[/.]', '-', 'g') AS dashed FROM cells WHERE violated),
readings AS (
    SELECT line_id, field_name, reading FROM offending, unnest(list_values) AS codes(reading)
    WHERE lower(reading) = lower(value)
    UNION SELECT line_id, field_name, day::DATE::VARCHAR AS reading
    FROM offending, unnest(CASE
        WHEN regexp_full_match(dashed, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
            THEN [try_strptime(dashed, '%Y-%m-%d')]
        WHEN regexp_full_match(dashed, '[0-9]{8}') THEN [try_strptime(dashed, '%Y%m%d')]
        WHEN regexp_full_match(dashed, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
            THEN [try_strptime(dashed, '%m-%d-%Y'), try_strptime(dashed, '%d-%m-%Y')]
        END) AS days(day)
    WHERE rule = 'date' AND year(day) >= 1
    UNION SELECT line_id, field_name, regexp_replace(value, '[() .-]', '', 'g') AS reading
    FROM offending
    WHERE rule = 'regex' AND regexp_full_match(reading, '[0-9]+') AND regexp_matches(reading, pattern)
)
SELECT line_id, field_name, sender, layout_id, rule, reaction, value AS bad_value,
    any_value(reading) AS proposed_value
FROM offending JOIN readings USING (line_id, field_name) GROUP BY ALL HAVING count(*) = 1
