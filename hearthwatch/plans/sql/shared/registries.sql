list_lines AS (
    SELECT list_name, raw_line, string_split(rtrim(raw_line, ','), ',') AS fields
    FROM (
        SELECT 'door_list' AS list_name, raw_line FROM door_list
        UNION ALL SELECT 'infrared_list', raw_line FROM infrared_list
        UNION ALL SELECT 'card_list', raw_line FROM card_list
        UNION ALL SELECT 'sensor_list', raw_line FROM sensor_list
    )
),
readable_lines AS (
    FROM list_lines
    WHERE CASE list_name
        WHEN 'card_list' THEN regexp_full_match(fields[2], '[+-]?[0-9]+')
            AND try_cast(fields[2] AS INTEGER) IS NOT NULL
        WHEN 'sensor_list' THEN fields[1] <> '' AND regexp_full_match(fields[4], '[+-]?[0-9]+')
            AND try_cast(fields[4] AS INTEGER) IS NOT NULL
        ELSE len(fields) >= 2
    END
),
devices AS (
    SELECT fields[1] AS deveui, if(list_name = 'door_list', 'mc', 'hw') AS kind, fields[2] AS home
    FROM readable_lines WHERE list_name IN ('door_list', 'infrared_list')
),
cards AS (
    SELECT fields[1] AS card_id, try_cast(fields[2] AS INTEGER) AS flag
    FROM readable_lines WHERE list_name = 'card_list'
),
sensors AS (
    SELECT fields[1] AS sensor_id, fields[2] AS block, fields[3] AS location,
        try_cast(fields[4] AS INTEGER) AS flag
    FROM readable_lines WHERE list_name = 'sensor_list'
),
