SELECT layout_id, field_name, shape AS pattern, count(*) AS records,
    count(*) FILTER (violated) AS violations,
    count(*) / sum(count(*)) OVER (PARTITION BY layout_id, field_name) AS share
FROM (
    SELECT *, regexp_replace(regexp_replace(regexp_replace(regexp_replace(
        value, '[A-Z]', 'A', 'g'), '[a-z]', 'a', 'g'), '[0-9]', '9', 'g'), '[^ -~]', '?', 'g') AS shape
    FROM cells)
GROUP BY layout_id, field_name, shape
