SELECT sender, file_id, lag(file_id) OVER copies AS previous_file_id,
    first_value(file_id) OVER copies AS first_file_id, len(texts) AS lines,
    file_date = lag(file_date) OVER copies AS same_file_date
FROM (
    SELECT sender, file_id, min(received_at) AS received_at, min(file_date) AS file_date,
        list(line_text ORDER BY line_text) AS texts
    FROM feed_lines GROUP BY ALL)
WINDOW copies AS (PARTITION BY sender, texts ORDER BY received_at, file_id)
QUALIFY previous_file_id IS NOT NULL
