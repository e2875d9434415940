SELECT (3 - grouping(group_id) - grouping(plan) - grouping(age_band))::INT AS detail_level,
    group_id, plan, age_band, count(*) AS members,
    count(*) FILTER (relationship = '1') AS subscribers,
    count(DISTINCT nullif(family_id, '')) AS families
FROM (
    SELECT *, 2023 - year(date_of_birth) AS age,
        CASE WHEN age IS NULL OR age < 0 THEN 'unknown' WHEN age <= 17 THEN '0-17'
            WHEN age <= 34 THEN '18-34' WHEN age <= 49 THEN '35-49' WHEN age <= 64 THEN '50-64'
            ELSE '65+' END AS age_band
    FROM year_end_members)
GROUP BY ROLLUP (group_id, plan, age_band) HAVING count(*) > 0
