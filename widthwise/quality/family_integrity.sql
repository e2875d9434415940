SELECT sender, file_date, family_id, count(DISTINCT nullif(member_id, '')) AS members,
    count(DISTINCT nullif(member_id, '')) FILTER (relationship = '1') AS subscribers,
    count(DISTINCT nullif(group_id, '')) AS group_count,
    EXISTS (
        SELECT 1 FROM records AS other
        WHERE verdict = 'Reject' AND other.relationship = '1' AND other.sender = loaded.sender
            AND other.file_date = loaded.file_date AND other.family_id = loaded.family_id
    ) AS subscriber_rejected
FROM loaded WHERE family_id != '' GROUP BY sender, file_date, family_id
HAVING subscribers != 1 OR group_count > 1
