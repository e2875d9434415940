-- The terms that the expected results share, as common table expressions.

-- Layouts
layout_json AS (
    SELECT layout_id, file_path, successor_id,
        CASE WHEN try(json_type(json_text)) = 'OBJECT' THEN json_text::JSON END AS body
    FROM layout_files
),
layout_types AS (
    SELECT layout_id, client_name, generate_subscripts(types, 1) AS record_type_no,
        unnest(types) AS body
    FROM (
        SELECT layout_id, body ->> 'clientName' AS client_name,
            json_extract(body, '$.memberFileLayout[*]') AS types
        FROM layout_json)
),
all_fields AS (
    SELECT layout_id, record_type_no::INT AS record_type_no, field_no::INT AS field_no,
        client_name, record_type, body ->> 'fieldName' AS field_name,
        CASE WHEN json_type(body, '$.position') LIKE '%INT'
            THEN try_cast(body ->> 'position' AS INT) END AS start_position,
        CASE WHEN json_type(body, '$.length') LIKE '%INT'
            THEN try_cast(body ->> 'length' AS INT) END AS field_length,
        lower(body ->> 'validationType') AS rule,
        CASE WHEN rule = 'list' AND json_type(body, '$.validationValues') = 'ARRAY'
                AND list_has_all(['VARCHAR'], json_type(body, '$.validationValues[*]'))
            THEN json_extract_string(body, '$.validationValues[*]') END AS list_values,
        CASE WHEN rule = 'checkstringlengthbounds'
                AND json_type(body, '$.validationValues.min') LIKE '%INT'
            THEN (body ->> '$.validationValues.min')::INT END AS min_length,
        CASE WHEN rule = 'checkstringlengthbounds'
                AND json_type(body, '$.validationValues.max') LIKE '%INT'
            THEN (body ->> '$.validationValues.max')::INT END AS max_length,
        CASE WHEN rule = 'regex' AND json_type(body, '$.validationValues') = 'VARCHAR'
            THEN body ->> 'validationValues' END AS pattern,
        coalesce(body ->> 'reactionCode', '') AS reaction_code,
        CASE lower(body ->> 'reactionType') WHEN 'reject record' THEN 'Reject'
            WHEN 'report' THEN 'Report' WHEN 'reportandload' THEN 'Report'
            WHEN 'ignore' THEN 'Ignore' END AS reaction,
        body ->> 'reactionType' AS reaction_as_written
    FROM (
        SELECT layout_id, client_name, record_type_no, body ->> 'recordType' AS record_type,
            generate_subscripts(json_extract(body, '$.fields[*]'), 1) AS field_no,
            unnest(json_extract(body, '$.fields[*]')) AS field_body
        FROM layout_types) AS listed(layout_id, client_name, record_type_no, record_type, field_no, body)
),
layout_problems AS (
    SELECT layout_id, 'unreadable' AS problem FROM layout_json WHERE body IS NULL
    UNION SELECT layout_id, 'no_fields' FROM layout_json
        WHERE body IS NOT NULL AND layout_id NOT IN (SELECT layout_id FROM layout_types)
    UNION SELECT layout_id, 'no_fields' FROM layout_types
        ANTI JOIN all_fields USING (layout_id, record_type_no)
    UNION SELECT layout_id, 'bad_name' FROM all_fields
        GROUP BY layout_id, record_type_no, lower(field_name)
        HAVING count(*) > 1 OR coalesce(lower(field_name), '') = ''
    UNION SELECT layout_id, 'bad_offset' FROM all_fields
        WHERE NOT coalesce(start_position >= 1 AND field_length >= 1, false)
    UNION SELECT layout_id, 'bad_rule' FROM all_fields WHERE coalesce(rule, '')
        NOT IN ('required', 'date', 'list', 'checkstringlengthbounds', 'regex', 'optional')
    UNION SELECT layout_id, 'bad_reaction' FROM all_fields WHERE reaction IS NULL
    UNION SELECT layout_id, 'bad_values' FROM all_fields WHERE CASE rule
        WHEN 'list' THEN list_values IS NULL
        WHEN 'checkstringlengthbounds' THEN NOT coalesce(min_length <= max_length, false)
        WHEN 'regex' THEN try(regexp_matches('', pattern)) IS NULL END
),
sound_fields AS MATERIALIZED (
    SELECT * FROM all_fields ANTI JOIN layout_problems USING (layout_id)
),
first_fields AS (SELECT * FROM sound_fields WHERE record_type_no = 1),
successions AS (
    SELECT layout_id, successor_id FROM layout_json
    WHERE layout_id IN (SELECT layout_id FROM first_fields)
        AND successor_id IN (SELECT layout_id FROM first_fields)
),

-- The feed: a cell is one field of one record
cells AS (
    SELECT *, $cut AS value, $fails AS failed, failed AND reaction != 'Ignore' AS violated,
        failed AND NOT (rule = 'date' AND regexp_full_match(value, '0000-[0-9]{2}-[0-9]{2}')
            AND try_cast('2000' || value[5:] AS DATE) IS NOT NULL) AS legacy_failed
    FROM feed_lines JOIN first_fields USING (layout_id)
),
records AS (
    SELECT line_id, file_id, line_no, sender, layout_id, file_date, received_at, line_text,
        client_name, record_type, $pivot_members, $verdict AS verdict,
        coalesce(arg_max(reaction_code, field_no) FILTER (violated), '') AS status,
        count(*) FILTER (violated) AS violations
    FROM cells GROUP BY ALL
),
loaded_texts AS (SELECT * FROM records WHERE verdict != 'Reject'),
loaded AS (
    SELECT line_id, file_id, sender, layout_id, file_date, received_at, $typed_members
    FROM loaded_texts
),
unread AS (SELECT * FROM feed_lines ANTI JOIN first_fields USING (layout_id)),
carried_cells AS (
    SELECT line_id, successor_id, revised.* EXCLUDE (layout_id), coalesce(old.value, '') AS value
    FROM feed_lines
    JOIN successions USING (layout_id)
    JOIN first_fields AS revised ON revised.layout_id = successor_id
    LEFT JOIN (SELECT line_id, field_name, value FROM cells) AS old USING (line_id, field_name)
),
carried_records AS (
    SELECT line_id, successor_id, $pivot_members, $verdict AS verdict
    FROM (SELECT *, $fails AND reaction != 'Ignore' AS violated FROM carried_cells) GROUP BY ALL
),
rosters AS (
    SELECT sender, file_date, count(*) AS records,
        lag(file_date) OVER (PARTITION BY sender ORDER BY file_date) AS previous_file_date
    FROM records GROUP BY sender, file_date
),

-- Configurations
configs AS (
    SELECT config_id, file_path,
        body ->> 'input_file_path' AS input_file_path,
        body ->> 'file_layout_path' AS file_layout_path,
        body ->> '$.output_paths.bronze' AS bronze_path,
        body ->> '$.output_paths.silver' AS silver_path,
        body ->> '$.output_paths.gold' AS gold_path,
        (body -> 'date_columns')::VARCHAR[] AS date_columns,
        body ->> '$.spark_config.app_name' AS app_name,
        CASE WHEN body IS NULL THEN 'unreadable'
            WHEN NOT coalesce('' NOT IN
                (input_file_path, file_layout_path, bronze_path, silver_path, gold_path), false)
                THEN 'incomplete'
            WHEN file_layout_path NOT IN (SELECT file_path FROM layout_json) THEN 'no_layout'
            WHEN file_layout_path NOT IN (
                SELECT file_path FROM layout_json SEMI JOIN first_fields USING (layout_id))
                THEN 'bad_layout' END AS problem
    FROM (
        SELECT *, CASE WHEN try(json_type(json_text)) = 'OBJECT' THEN json_text::JSON END AS body
        FROM run_configs)
),

-- Uploads
upload_texts AS (
    SELECT upload_id, layout_id, record_type,
        regexp_replace(hex(file_bytes), '^EFBBBF', '') AS digits,
        CASE upper(coalesce(charset_name, 'UTF-8'))
            WHEN 'UTF-8' THEN try(decode(unhex(digits)))
            WHEN 'ISO-8859-1' THEN array_to_string(list_transform(
                regexp_extract_all(digits, '..'), lambda pair: chr(('0x' || pair)::INT)), '')
        END AS text
    FROM raw_uploads
),
upload_lines AS (
    SELECT upload_id, generate_subscripts(lines, 1)::INT AS line_no, unnest(lines) AS line_text
    FROM (
        SELECT upload_id, string_split_regex(text, '\r\n|\r|\n') AS pieces,
            CASE WHEN pieces[-1] = '' THEN pieces[:-2] ELSE pieces END AS lines
        FROM upload_texts)
),
upload_types AS (
    SELECT upload_id, layout_id, min(record_type_no) AS record_type_no
    FROM upload_texts AS upload JOIN sound_fields AS field USING (layout_id)
    WHERE upload.record_type IS NULL OR upload.record_type = field.record_type
    GROUP BY ALL
),
upload_cells AS (
    SELECT *, $cut AS value, $fails AND reaction != 'Ignore' AS violated
    FROM upload_lines JOIN upload_types USING (upload_id)
    JOIN sound_fields USING (layout_id, record_type_no)
),

-- Enrollments
periods AS (
    SELECT DISTINCT *, coalesce(termination_date, DATE '9999-12-31') AS last_day
    FROM enrollments
    WHERE member_id != '' AND effective_date <= coalesce(termination_date, DATE '9999-12-31')
),
year_end_members AS (
    SELECT * FROM periods WHERE DATE '2023-12-31' BETWEEN effective_date AND last_day
    QUALIFY row_number() OVER (
        PARTITION BY member_id ORDER BY loaded_at DESC, enrollment_id DESC) = 1
),
newest_covers AS (
    SELECT $members FROM enrollments WHERE member_id != '' AND effective_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY member_id, effective_date ORDER BY loaded_at DESC, enrollment_id DESC) = 1
),
-- A span starts on a covered day that follows an uncovered one, and ends on the next day
-- that an uncovered one follows.
spans AS (
    SELECT member_id, span_start, min(span_end) AS span_end
    FROM (
        SELECT DISTINCT member_id, effective_date AS span_start FROM periods AS own
        WHERE NOT EXISTS (SELECT 1 FROM periods AS other WHERE other.member_id = own.member_id
            AND own.effective_date - 1 BETWEEN other.effective_date AND other.last_day))
    JOIN (
        SELECT member_id, last_day AS span_end FROM periods AS own
        WHERE NOT EXISTS (SELECT 1 FROM periods AS other WHERE other.member_id = own.member_id
            AND own.last_day + 1 BETWEEN other.effective_date AND other.last_day))
    USING (member_id)
    WHERE span_end >= span_start GROUP BY ALL
),

-- The collection and the logs
standing_documents AS (
    SELECT *, $json_members
    FROM (
        SELECT *, CASE WHEN try(json_type(json_text)) = 'OBJECT' THEN json_text::JSON END AS body
        FROM member_documents)
),
log_entries AS (
    SELECT DISTINCT run_id, line_no, part.log_level, part.message,
        try_strptime(part.time, '%Y-%m-%d %H:%M:%S,%g') AS logged_at
    FROM (
        SELECT *, regexp_extract(log_text,
            '(?s)^([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2},[0-9]{3}) - ([A-Z]+) - (.*)',
            ['time', 'log_level', 'message']) AS part
        FROM run_logs)
    WHERE logged_at IS NOT NULL AND part.time >= '0001'
)
