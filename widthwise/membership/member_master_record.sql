WITH sources AS (
    SELECT member_id, line_id, {'source': 1, 'day': file_date, 'time': received_at, 'id': line_id} AS recency,
        [$named_members] AS texts
    FROM loaded
    UNION ALL
    SELECT member_id, NULL, {'source': 0, 'day': DATE '2000-01-01', 'time': loaded_at, 'id': enrollment_id},
        [$named_members]
    FROM enrollments
),
details AS (
    SELECT member_id, line_id, recency, max(recency) OVER (PARTITION BY member_id) AS first_recency,
        unnest(texts, recursive := true)
    FROM sources WHERE member_id != ''
),
usable AS (
    SELECT * FROM details
    WHERE text != '' AND name IN ('first_name', 'last_name', 'sex_code', 'date_of_birth',
        'social_security_number', 'address1', 'country', 'phone_number')
    AND NOT (name = 'date_of_birth' AND text = '1900-01-01')
    AND NOT (name LIKE '%number' AND regexp_full_match(text, '0+|1+|2+|3+|4+|5+|6+|7+|8+|9+'))
    AND NOT EXISTS (
        SELECT 1 FROM cells WHERE violated AND cells.line_id = details.line_id
        AND field_name = regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(
            name, '_name', 'Name'), '_code', 'Code'), '_of_birth', 'OfBirth'), '_security', 'Security'),
            '_number', 'Number'))
),
chosen AS (
    SELECT member_id, name, arg_max(text, recency) AS text, max(recency) != max(first_recency) AS inherited,
        count(DISTINCT text) > 1 AS conflicting
    FROM usable GROUP BY member_id, name
)
SELECT member_id,
    any_value(text) FILTER (name = 'first_name') AS first_name,
    any_value(text) FILTER (name = 'last_name') AS last_name,
    any_value(text) FILTER (name = 'sex_code') AS sex_code,
    (any_value(text) FILTER (name = 'date_of_birth'))::DATE AS date_of_birth,
    any_value(text) FILTER (name = 'social_security_number') AS social_security_number,
    any_value(text) FILTER (name = 'address1') AS address1,
    any_value(text) FILTER (name = 'country') AS country,
    any_value(text) FILTER (name = 'phone_number') AS phone_number,
    coalesce(list(name ORDER BY name) FILTER (inherited), []) AS inherited_columns,
    coalesce(list(name ORDER BY name) FILTER (conflicting), []) AS conflicting_columns
FROM (SELECT DISTINCT member_id FROM details) LEFT JOIN chosen USING (member_id) GROUP BY member_id
