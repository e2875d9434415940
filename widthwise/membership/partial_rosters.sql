WITH entries AS (
    SELECT sender, file_date, member_id, as_date(termination_date) AS ends
    FROM records WHERE member_id != ''
    QUALIFY row_number() OVER (
        PARTITION BY sender, file_date, member_id ORDER BY received_at DESC, line_id DESC) = 1
)
SELECT rosters.sender, rosters.file_date, previous_file_date,
    count(*) FILTER (earlier.ends IS NULL OR earlier.ends >= rosters.file_date) AS expected,
    count(*) FILTER (
        (earlier.ends IS NULL OR earlier.ends >= rosters.file_date) AND later.member_id IS NULL) AS missing,
    missing >= 5 AND 5 * missing > expected AS hold
FROM rosters
JOIN entries AS earlier ON earlier.sender = rosters.sender AND earlier.file_date = previous_file_date
LEFT JOIN entries AS later ON later.sender = rosters.sender AND later.file_date = rosters.file_date
    AND later.member_id = earlier.member_id
GROUP BY rosters.sender, rosters.file_date, previous_file_date
