SELECT layout_id, field_name,
    row_number() OVER (PARTITION BY layout_id, field_name ORDER BY count(*) DESC, value)::INT
        AS value_rank,
    value AS bad_value, count(*) AS records, count(DISTINCT sender) AS senders
FROM cells WHERE violated GROUP BY layout_id, field_name, value
QUALIFY value_rank <= 10
