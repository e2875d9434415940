SELECT entry_id, column_name, trim(value, ' ') AS bad_value
FROM member_entries UNPIVOT (value FOR column_name IN (relationship, sex_code, country))
WHERE CASE column_name
    WHEN 'relationship' THEN bad_value NOT IN ('1', '2', 'X')
    WHEN 'sex_code' THEN bad_value NOT IN ('M', 'F')
    ELSE bad_value NOT IN ('USA', 'CAN') END
