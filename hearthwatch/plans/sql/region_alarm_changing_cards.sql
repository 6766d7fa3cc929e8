WITH
messages AS (FROM archived_messages),
-- include registries
-- include readings
-- include card_periods
batched AS (
    SELECT reading.*, block, location, sensors.flag, 0 AS run, 0 AS phase,
        epoch_us(arrival_ts) // 60000000 * 60 AS batch
    FROM position_readings reading JOIN card_periods USING (card_id) JOIN sensors USING (sensor_id)
    WHERE card_periods.flag = 0 AND arrival_ts >= coalesce(valid_from, '-infinity')
        AND arrival_ts < coalesce(valid_to, 'infinity')
),
-- include tracks
result AS (
    SELECT * EXCLUDE (run, phase) FROM region_alarms
)
FROM result
