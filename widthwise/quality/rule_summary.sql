SELECT layout_id, field_name, rule, reaction, count(*) AS checked,
    count(*) FILTER (violated) AS failed, count(*) FILTER (violated) / count(*) AS fail_rate
FROM cells GROUP BY ALL
