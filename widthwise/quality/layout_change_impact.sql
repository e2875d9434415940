SELECT layout_id, sender, old.verdict AS old_verdict, revised.verdict AS new_verdict, successor_id,
    count(*) AS records, count(DISTINCT nullif(old.member_id, '')) AS members
FROM records AS old JOIN carried_records AS revised USING (line_id) GROUP BY ALL
