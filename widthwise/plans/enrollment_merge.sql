WITH source AS (
    SELECT $members FROM loaded WHERE member_id != '' AND effective_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY member_id, effective_date
        ORDER BY file_date DESC, received_at DESC, line_id DESC) = 1
)
SELECT *, 'inserted' AS action FROM source ANTI JOIN newest_covers USING (member_id, effective_date)
UNION ALL SELECT *, 'kept' FROM newest_covers ANTI JOIN source USING (member_id, effective_date)
UNION ALL SELECT *, 'unchanged' FROM (FROM source INTERSECT FROM newest_covers)
UNION ALL SELECT *, 'updated' FROM (FROM source EXCEPT FROM newest_covers)
    SEMI JOIN newest_covers USING (member_id, effective_date)
