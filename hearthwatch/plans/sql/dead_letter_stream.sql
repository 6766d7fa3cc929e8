WITH
messages AS (FROM live_messages),
-- include readings
result AS (
    SELECT msg_partition, msg_offset, arrival_ts, payload, CASE
        WHEN NOT is_object THEN 'bad_json'
        WHEN deveui IS NULL OR app_id IS NULL THEN 'missing_field'
        WHEN app_id <> 'A1515692508126' THEN NULL
        WHEN json_type(ids) IS DISTINCT FROM 'ARRAY' THEN 'bad_ids'
        WHEN reading_type IS NULL THEN 'missing_type'
        WHEN reading_type = '定位' AND device_ts IS NULL THEN 'bad_timestamp'
    END AS reason
    FROM decoded WHERE reason IS NOT NULL
)
FROM result
