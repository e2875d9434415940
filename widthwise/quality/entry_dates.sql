SELECT entry_id, as_date(born) AS date_of_birth, as_date(starts) AS effective_date,
    as_date(ends) AS termination_date,
    list_filter([
        CASE WHEN date_of_birth IS NULL THEN 'date_of_birth' END,
        CASE WHEN effective_date IS NULL THEN 'effective_date' END,
        CASE WHEN termination_date IS NULL THEN 'termination_date' END
    ], lambda name: name IS NOT NULL) AS failed_columns
FROM (
    SELECT entry_id, trim(date_of_birth, ' ') AS born, trim(effective_date, ' ') AS starts,
        trim(termination_date, ' ') AS ends
    FROM member_entries)
