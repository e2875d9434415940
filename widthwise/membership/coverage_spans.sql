SELECT member_id, row_number() OVER in_order::INT AS span_no, span_start, span_end,
    count(*) AS periods, (span_start - lag(span_end) OVER in_order - 1)::INT AS gap_days
FROM spans JOIN periods USING (member_id)
WHERE effective_date BETWEEN span_start AND span_end
GROUP BY member_id, span_start, span_end
WINDOW in_order AS (PARTITION BY member_id ORDER BY span_start)
