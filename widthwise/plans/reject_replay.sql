SELECT line_id, successor_id, verdict AS reaction_type, $typed_members
FROM carried_records ANTI JOIN loaded USING (line_id)
WHERE verdict != 'Reject'
