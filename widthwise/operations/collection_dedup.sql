WITH contents AS (
    SELECT *, CASE WHEN body IS NULL THEN doc_id::VARCHAR
        ELSE to_json(list_sort(map_entries(body::MAP(VARCHAR, VARCHAR))))::VARCHAR END AS content
    FROM standing_documents
)
SELECT doc_id, member_id, count(*) OVER (PARTITION BY content) AS copies,
    max(inserted_at) OVER (PARTITION BY content) AS last_inserted_at
FROM contents QUALIFY row_number() OVER (PARTITION BY content ORDER BY inserted_at, doc_id) = 1
