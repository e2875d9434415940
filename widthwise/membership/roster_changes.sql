WITH entries AS (
    SELECT sender, file_date, member_id, [$named_members] AS columns
    FROM records WHERE member_id != ''
    QUALIFY row_number() OVER (
        PARTITION BY sender, file_date, member_id ORDER BY received_at DESC, line_id DESC) = 1
),
later AS (
    SELECT * FROM entries JOIN rosters USING (sender, file_date) WHERE previous_file_date IS NOT NULL
),
earlier AS (
    SELECT rosters.*, member_id, columns
    FROM entries JOIN rosters ON rosters.sender = entries.sender
        AND previous_file_date = entries.file_date
)
SELECT sender, file_date, member_id, previous_file_date,
    CASE WHEN earlier.columns IS NULL THEN 'added' WHEN later.columns IS NULL THEN 'dropped'
        ELSE 'changed' END AS change_type,
    list_sort([later.columns[n].name FOR n IN range(1, 17)
        IF later.columns[n].text != earlier.columns[n].text]) AS changed_columns
FROM later FULL JOIN earlier USING (sender, file_date, member_id, previous_file_date)
WHERE change_type != 'changed' OR len(changed_columns) > 0
