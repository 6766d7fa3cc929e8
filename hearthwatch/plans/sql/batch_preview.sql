WITH
messages AS (FROM archived_messages),
-- include readings
result AS (
    SELECT date_trunc('minute', arrival_ts) AS batch_start,
        row_number() OVER (
            PARTITION BY batch_start ORDER BY arrival_ts, msg_partition, msg_offset, list_pos
        )::INTEGER AS place,
        card_id, sensor_id, read_ts, count(*) OVER (PARTITION BY batch_start) AS batch_readings
    FROM position_readings
    QUALIFY place <= 10
)
FROM result
