SELECT entry_id, length(trim(first_name, ' '))::INT AS name_length,
    CASE WHEN name_length < 5 THEN 'short' ELSE 'long' END AS side
FROM member_entries WHERE name_length NOT BETWEEN 5 AND 12
