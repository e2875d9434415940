SELECT * FROM upload_lines
