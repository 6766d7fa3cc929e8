-- include registries
-- include readings
sightings AS (
    SELECT msg_partition, msg_offset, arrival_ts, card_id, sensor_id, read_ts, block, location,
        sensors.flag
    FROM position_readings JOIN cards USING (card_id) JOIN sensors USING (sensor_id)
    WHERE cards.flag = 0
),
