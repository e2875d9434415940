SELECT false AS is_new, coalesce(len(json_keys(body)), 0)::INT AS key_count, $members
FROM standing_documents
UNION ALL
SELECT true, key_count::INT, $exported_members
FROM loaded_texts
JOIN (SELECT layout_id, count(*) AS key_count FROM first_fields GROUP BY ALL) USING (layout_id)
