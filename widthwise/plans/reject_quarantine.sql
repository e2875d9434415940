SELECT line_id, sender, file_id, line_no, line_text, 'rejected' AS reason,
    list(field_name ORDER BY field_no) AS failed_fields,
    list(reaction_code ORDER BY field_no) AS reaction_codes
FROM cells WHERE violated GROUP BY ALL HAVING bool_or(reaction = 'Reject')
UNION ALL
SELECT line_id, sender, file_id, line_no, line_text, 'no_layout', [], [] FROM unread
