WITH RECURSIVE holders AS (
    SELECT member_id, [family_id] AS identifier FROM enrollments
    WHERE member_id != '' AND family_id != ''
    UNION SELECT member_id, [lower(last_name), lower(address1), lower(country)] FROM enrollments
    WHERE member_id != '' AND last_name != '' AND address1 != '' AND country != ''
),
links AS (
    SELECT DISTINCT a.member_id, b.member_id AS other FROM holders AS a JOIN holders AS b USING (identifier)
),
reachable AS (
    SELECT DISTINCT member_id AS origin, member_id FROM enrollments WHERE member_id != ''
    UNION SELECT origin, other FROM reachable JOIN links USING (member_id)
)
SELECT household_id, count(DISTINCT member_id) AS members,
    count(DISTINCT nullif(family_id, '')) AS families
FROM enrollments
JOIN (SELECT member_id, min(origin) AS household_id FROM reachable GROUP BY ALL) USING (member_id)
GROUP BY household_id
