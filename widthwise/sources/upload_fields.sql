SELECT upload_id, line_no, layout_id, record_type, list(value ORDER BY field_no) AS field_values
FROM upload_cells GROUP BY ALL
