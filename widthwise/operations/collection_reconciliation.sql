WITH typed AS (
    SELECT doc_id, inserted_at, $typed_members
    FROM (
        SELECT * REPLACE (left(date_of_birth, 10) AS date_of_birth,
            left(effective_date, 10) AS effective_date, left(termination_date, 10) AS termination_date)
        FROM standing_documents)
),
latest AS (
    SELECT member_id, effective_date, [$named_members] AS document,
        count(*) OVER (PARTITION BY member_id, effective_date) AS documents
    FROM typed WHERE member_id != '' AND effective_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY member_id, effective_date ORDER BY inserted_at DESC, doc_id DESC) = 1
),
compared AS (
    SELECT *, list_sort([enrolled[n].name FOR n IN range(1, 17) IF document IS NOT NULL
        AND enrolled IS NOT NULL AND enrolled[n].text IS DISTINCT FROM document[n].text]) AS differing
    FROM (SELECT member_id, effective_date, [$named_members] AS enrolled FROM newest_covers)
    FULL JOIN latest USING (member_id, effective_date)
)
SELECT member_id, effective_date,
    CASE WHEN document IS NULL THEN 'missing' WHEN enrolled IS NULL THEN 'orphan'
        WHEN len(differing) > 0 THEN 'different' ELSE 'same' END AS outcome,
    differing AS differing_columns, coalesce(documents, 0) AS documents
FROM compared
