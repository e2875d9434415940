SELECT line_id, layout_id, $members FROM loaded
