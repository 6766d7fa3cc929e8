-- Needs "messages". Members are looked up from the back, since the last of a name counts.
span AS (
    SELECT min(arrival_ts) AS first_ts, max(arrival_ts) AS last_ts,
        epoch_us(min(arrival_ts)) // 1000000 AS first_tick,
        epoch_us(max(arrival_ts)) // 1000000 AS last_tick
    FROM messages
),
top_level AS MATERIALIZED (
    SELECT *, list_reverse(json_keys(body)) AS top_names, list_reverse(body -> '$.*') AS top_values
    FROM (
        SELECT *, CASE WHEN json_type(try_cast(payload AS JSON)) = 'OBJECT'
            THEN try_cast(payload AS JSON) END AS body
        FROM messages
    )
),
second_level AS MATERIALIZED (
    SELECT *, list_reverse(json_keys(part)) AS part_names,
        list_reverse(part -> '$.*') AS part_values
    FROM (SELECT *, top_values[list_position(top_names, 'dataDecode')] AS part FROM top_level)
),
third_level AS MATERIALIZED (
    SELECT *, list_reverse(json_keys(leaf)) AS value_names,
        list_reverse(leaf -> '$.*') AS value_items,
        top_values[list_position(top_names, 'timestamp')] ->> '$' AS clock
    FROM (SELECT *, part_values[list_position(part_names, 'values')] AS leaf FROM second_level)
),
decoded AS MATERIALIZED (
    SELECT msg_partition, msg_offset, arrival_ts, payload, body IS NOT NULL AS is_object,
        top_names, top_values, value_names, value_items,
        lower(top_values[list_position(top_names, 'deveui')] ->> '$') AS deveui,
        top_values[list_position(top_names, 'appId')] ->> '$' AS app_id,
        part_values[list_position(part_names, 'type')] ->> '$' AS reading_type,
        value_items[list_position(value_names, 'ids')] AS ids,
        CASE WHEN regexp_full_match(clock, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:[0-5]\d\.\d{3}Z')
            THEN try_cast(left(clock, 23) AS TIMESTAMP) END AS device_ts
    FROM third_level
),
presence_readings AS (
    SELECT msg_partition, msg_offset, arrival_ts, deveui, app_id
    FROM decoded WHERE deveui IS NOT NULL AND app_id IN ('A1515692148049', 'A1515692177429')
),
position_readings AS (
    FROM (
        SELECT msg_partition, msg_offset, arrival_ts,
            (generate_subscripts(ids ->> '$[*]', 1) - 1)::INTEGER AS list_pos,
            unnest(ids ->> '$[*]') AS card_id, deveui AS sensor_id,
            date_trunc('second', device_ts) AS read_ts
        FROM decoded
        WHERE deveui IS NOT NULL AND app_id = 'A1515692508126' AND reading_type = '定位'
            AND json_type(ids) = 'ARRAY' AND device_ts IS NOT NULL
    )
    WHERE card_id IS NOT NULL
),
