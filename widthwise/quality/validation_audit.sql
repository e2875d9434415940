SELECT line_id, field_name, layout_id, sha256(line_text) AS record_hash, rule, reaction_code, reaction
FROM cells WHERE violated
