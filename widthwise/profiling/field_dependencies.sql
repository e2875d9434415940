WITH combined AS (
    SELECT row_number() OVER () AS id, named FROM (
        SELECT DISTINCT list_filter([$named_members], lambda cell: cell.text != '') AS named FROM loaded_texts)
),
filled AS MATERIALIZED (SELECT id, unnest(named, recursive := true) FROM combined),
counted AS (
    SELECT a.name AS one, b.name AS other, c.name AS dependent, a.text AS a_text, b.text AS b_text, count(*) AS n
    FROM filled AS a JOIN filled AS b USING (id) JOIN filled AS c USING (id)
    WHERE a.name <= b.name AND c.name NOT IN (a.name, b.name)
    GROUP BY a.name, b.name, c.name, a.text, b.text, c.text
),
holding AS MATERIALIZED (
    SELECT one, other, dependent, sum(size)::BIGINT AS combinations, count(*) AS group_count,
        sum(size - commonest)::BIGINT AS exceptions
    FROM (SELECT one, other, dependent, a_text, b_text, sum(n) AS size, max(n) AS commonest FROM counted GROUP BY ALL)
    GROUP BY ALL HAVING combinations - group_count >= greatest(10, 20 * exceptions)
)
SELECT IF(one = other, one, one || ',' || other) AS determinant, dependent, combinations, group_count, exceptions
FROM holding AS pair
WHERE one = other OR NOT EXISTS (
    FROM holding AS alone
    WHERE alone.one = alone.other AND alone.dependent = pair.dependent AND alone.one IN (pair.one, pair.other))
