WITH marked AS (
    SELECT layout_id, field_name, value, as_date(value) IS NOT NULL AS is_date,
        greatest(10, count(nullif(value, '')) OVER (PARTITION BY layout_id, field_name) / 100) AS least,
        value != '' AND count(*) OVER (PARTITION BY layout_id, field_name, value) >= least
            AS common_value,
        value != '' AND count(*) OVER (PARTITION BY layout_id, field_name, length(value)) >= least
            AS common_length
    FROM cells
)
SELECT layout_id, field_name,
    CASE WHEN 10 * count(*) FILTER (value = '') > count(*) THEN 'optional'
        WHEN 10 * count(*) FILTER (is_date) >= 9 * count(nullif(value, '')) THEN 'date'
        WHEN 10 * count(*) FILTER (common_value) >= 9 * count(nullif(value, '')) THEN 'list'
        WHEN bool_or(common_length) THEN 'checkstringlengthbounds'
        ELSE 'required' END AS suggested_rule,
    CASE WHEN suggested_rule = 'list'
        THEN list(DISTINCT value ORDER BY value) FILTER (common_value) END AS list_values,
    CASE WHEN suggested_rule = 'checkstringlengthbounds'
        THEN min(length(value)::INT) FILTER (common_length) END AS min_length,
    CASE WHEN suggested_rule = 'checkstringlengthbounds'
        THEN max(length(value)::INT) FILTER (common_length) END AS max_length
FROM marked GROUP BY layout_id, field_name
