WITH claimed AS (SELECT line_id, sender, member_id, unnest([$named_members], recursive := true) FROM loaded),
standing AS (
    SELECT * FROM (SELECT member_id, unnest([$named_members], recursive := true) FROM enrollments) WHERE text != ''
)
SELECT * FROM (
    SELECT line_id, name AS column_name,
        CASE WHEN name IN ('member_id', 'family_id', 'group_id', 'plan')
                AND NOT EXISTS (FROM standing AS s WHERE s.name = c.name AND s.text = c.text) THEN 'unknown'
            WHEN name IN ('family_id', 'group_id', 'date_of_birth', 'social_security_number')
                AND EXISTS (FROM standing AS s WHERE s.member_id = c.member_id AND s.name = c.name)
                AND NOT EXISTS (
                    FROM standing AS s WHERE s.member_id = c.member_id AND s.name = c.name AND s.text = c.text)
                AND member_id != '' THEN 'contradicted' END AS finding,
        sender, member_id
    FROM claimed AS c WHERE text != '')
WHERE finding IS NOT NULL
