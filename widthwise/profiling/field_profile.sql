WITH counts AS (SELECT layout_id, field_name, value, count(*) AS n FROM cells GROUP BY ALL)
SELECT layout_id, field_name, sum(n)::BIGINT AS records,
    coalesce(sum(n) FILTER (value = ''), 0)::BIGINT AS blanks,
    count(*) FILTER (value != '') AS distinct_values,
    min(length(nullif(value, '')))::INT AS min_length, max(length(nullif(value, '')))::INT AS max_length,
    first(value ORDER BY n DESC, value) FILTER (value != '') AS top_value,
    coalesce(max(n) FILTER (value != ''), 0) AS top_count
FROM counts GROUP BY ALL
