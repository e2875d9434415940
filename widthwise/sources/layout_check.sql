SELECT layout_id, count(problem) = 0 AS sound,
    coalesce(list(problem ORDER BY problem) FILTER (problem IS NOT NULL), []) AS problems
FROM layout_json LEFT JOIN layout_problems USING (layout_id)
GROUP BY layout_id
