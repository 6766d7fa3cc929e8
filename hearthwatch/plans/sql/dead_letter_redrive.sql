WITH
messages AS (FROM archived_messages),
-- include sightings
repaired AS (
    SELECT msg_partition, msg_offset, arrival_ts, unnest(ids ->> '$[*]') AS card_id,
        deveui AS sensor_id, date_trunc('second', arrival_ts) AS read_ts
    FROM decoded
    WHERE deveui IS NOT NULL AND app_id = 'A1515692508126' AND reading_type = '定位'
        AND json_type(ids) = 'ARRAY' AND device_ts IS NULL
),
batched AS (
    SELECT *, 0 AS phase, epoch_us(arrival_ts) // 60000000 * 60 AS batch
    FROM (
        SELECT *, unnest(['withdrawn', 'added']) AS run FROM sightings
        UNION ALL BY NAME
        SELECT repaired.*, block, location, sensors.flag, 'added' AS run
        FROM repaired JOIN cards USING (card_id) JOIN sensors USING (sensor_id)
        WHERE cards.flag = 0
    )
),
-- include tracks
result AS (
    SELECT any_value(run) AS correction, time_ms, card_id, block, sensor_id, mode, ts
    FROM region_alarms GROUP BY ALL HAVING count(*) = 1
)
FROM result
