WITH covers AS (
    SELECT sender, member_id, file_date, plan, effective_date AS since,
        coalesce(termination_date, DATE '9999-12-31') AS until
    FROM loaded WHERE member_id != '' AND effective_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY sender, member_id, effective_date, file_date
        ORDER BY received_at DESC, line_id DESC) = 1
),
reports AS (
    SELECT sender, member_id, file_date,
        lag(file_date) OVER (PARTITION BY sender, member_id ORDER BY file_date) AS reported_before
    FROM covers GROUP BY sender, member_id, file_date
),
horizons AS (
    SELECT r.sender, r.member_id, r.file_date, min(least(c.since, corrected.since)) AS horizon
    FROM reports AS r JOIN covers AS c USING (sender, member_id, file_date)
    LEFT JOIN covers AS corrected
        ON (corrected.sender, corrected.member_id) = (r.sender, r.member_id)
        AND corrected.file_date = r.reported_before AND corrected.plan IS NOT DISTINCT FROM c.plan
        AND c.since <= corrected.until AND corrected.since <= c.until
    GROUP BY ALL
),
stretches AS (
    SELECT *, lead(day) OVER (PARTITION BY sender, member_id ORDER BY day) - 1 AS through
    FROM (SELECT DISTINCT sender, member_id, unnest([since, until + 1, file_date]) AS day FROM covers)
),
spoken AS (
    SELECT sender, member_id, file_date, day, through, max((day BETWEEN since AND until)::INT) AS covered
    FROM stretches JOIN horizons USING (sender, member_id) JOIN covers USING (sender, member_id, file_date)
    WHERE day >= horizon GROUP BY ALL
),
signed AS (
    SELECT *, covered - lag(covered, 1, 0) OVER (PARTITION BY sender, member_id, day ORDER BY file_date) AS sign
    FROM spoken
),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY sender, member_id, file_date ORDER BY day)
        - row_number() OVER (PARTITION BY sender, member_id, file_date, sign ORDER BY day) AS run
    FROM signed WHERE day < file_date
),
changes AS (
    SELECT sender, member_id, file_date, sign, min(day) AS first_day, max(through) AS last_day
    FROM runs WHERE sign != 0 GROUP BY sender, member_id, file_date, sign, run
)
SELECT sender, member_id, file_date,
    CASE WHEN sign < 0 THEN 'ended'
        WHEN (SELECT arg_max(covered, s.file_date) FROM spoken AS s
            WHERE s.sender = changes.sender AND s.member_id = changes.member_id
            AND s.file_date <= changes.file_date AND s.through = changes.first_day - 1) = 1 THEN 'extended'
        ELSE 'added' END AS change_type,
    first_day, last_day, (sign * (last_day - first_day + 1))::INT AS days
FROM changes JOIN rosters USING (sender, file_date) WHERE previous_file_date IS NOT NULL
