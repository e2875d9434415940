SELECT entry_id, column_name, value IS NULL AS was_null
FROM member_entries UNPIVOT INCLUDE NULLS (
    value FOR column_name IN (member_id, group_id, family_id, address1, plan))
WHERE coalesce(trim(value, ' '), '') = ''
