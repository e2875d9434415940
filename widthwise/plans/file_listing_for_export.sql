SELECT file_id, sender, folder, file_name, file_date || 'T00:00:00.000Z' AS file_date,
    strftime(make_timestamp(epoch_us(sent_at)), '%Y-%m-%dT%H:%M:%S.%gZ') AS sent_at,
    strftime(received_at, '%Y-%m-%dT%H:%M:%S.%gZ') AS received_at, declared_lines
FROM feed_files
