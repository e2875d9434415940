SELECT entry_id, trim(phone_number, ' ') AS bad_value
FROM member_entries WHERE NOT regexp_full_match(bad_value, '[0-9]{10}')
