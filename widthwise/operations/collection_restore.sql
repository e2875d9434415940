WITH texts AS (
    SELECT * REPLACE (
            regexp_replace(date_of_birth, '^(.{10})T00:00:00\.000Z$', '\1') AS date_of_birth,
            regexp_replace(effective_date, '^(.{10})T00:00:00\.000Z$', '\1') AS effective_date,
            regexp_replace(termination_date, '^(.{10})T00:00:00\.000Z$', '\1') AS termination_date),
        list_distinct(coalesce(json_keys(body), [])) AS own_keys, [$member_keys] AS known_keys
    FROM standing_documents
)
SELECT doc_id,
    CASE WHEN len(own_keys) = 0 THEN 'no_keys'
        WHEN date_of_birth != '' AND as_date(date_of_birth) IS NULL
            OR effective_date != '' AND as_date(effective_date) IS NULL
            OR termination_date != '' AND as_date(termination_date) IS NULL THEN 'bad_date'
        ELSE 'restored' END AS outcome,
    $typed_members,
    list_sort([name FOR name IN known_keys IF NOT list_contains(own_keys, name)]) AS missing_keys,
    list_sort([name FOR name IN own_keys IF NOT list_contains(known_keys, name)]) AS extra_keys
FROM texts
