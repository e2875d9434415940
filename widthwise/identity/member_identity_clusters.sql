WITH RECURSIVE holders AS (
    SELECT member_id, [social_security_number] AS identifier FROM enrollments
    WHERE member_id != '' AND regexp_full_match(social_security_number, '[0-9]{9}')
        AND social_security_number != repeat(social_security_number[1], 9)
    UNION SELECT member_id, [date_of_birth::VARCHAR, lower(first_name), lower(last_name)]
    FROM enrollments
    WHERE member_id != '' AND date_of_birth IS NOT NULL AND first_name != '' AND last_name != ''
),
links AS (
    SELECT DISTINCT a.member_id, b.member_id AS other FROM holders AS a JOIN holders AS b USING (identifier)
),
reachable AS (
    SELECT DISTINCT member_id AS origin, member_id FROM enrollments WHERE member_id != ''
    UNION SELECT origin, other FROM reachable JOIN links USING (member_id)
)
SELECT origin AS member_id, min(member_id) AS person_id, count(*) AS cluster_size
FROM reachable GROUP BY origin
