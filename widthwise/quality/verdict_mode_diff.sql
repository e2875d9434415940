WITH legacy AS (
    SELECT line_id,
        coalesce(arg_max(reaction_code, field_no) FILTER (legacy_failed), '') AS legacy_status,
        CASE WHEN legacy_status = '' THEN 'Load'
            WHEN arg_max(reaction_as_written = 'Reject Record' AND rule != 'optional', field_no)
            THEN 'Reject' ELSE 'Report' END AS legacy_verdict
    FROM cells GROUP BY line_id
)
SELECT line_id, layout_id, verdict, legacy_verdict, legacy_status,
    'Reject' IN (verdict, legacy_verdict) AS changes_silver
FROM records JOIN legacy USING (line_id) WHERE verdict != legacy_verdict
