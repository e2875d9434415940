WITH counts AS (
    SELECT sender, file_date, column_name, value, count(*) AS n
    FROM records UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (relationship, sex_code, country, family_type, plan))
    GROUP BY ALL
),
compared AS (
    SELECT rosters.*, column_name, value,
        coalesce(sum(n) FILTER (counts.file_date = rosters.file_date), 0) AS later,
        coalesce(sum(n) FILTER (counts.file_date = previous_file_date), 0) AS earlier
    FROM rosters JOIN counts ON counts.sender = rosters.sender
        AND counts.file_date IN (rosters.file_date, previous_file_date)
    WHERE previous_file_date IS NOT NULL GROUP BY ALL
)
SELECT sender, file_date, column_name, previous_file_date, records,
    sum(abs(later * previous_records - earlier * records)) / (2 * records * any_value(previous_records))
        AS distance,
    count(*) FILTER (earlier = 0) AS new_values
FROM (
    SELECT *, sum(earlier) OVER (PARTITION BY sender, file_date, column_name) AS previous_records
    FROM compared)
GROUP BY sender, file_date, column_name, previous_file_date, records
