WITH
messages AS (FROM archived_messages),
-- include registries
-- include readings
result AS (
    SELECT card_id, max(arrival_ts) AS last_ts,
        arg_max(sensor_id, (arrival_ts, msg_partition, msg_offset)) AS last_sensor_id
    FROM (SELECT DISTINCT card_id FROM cards WHERE flag = 0)
    LEFT JOIN position_readings USING (card_id)
    GROUP BY card_id
    HAVING coalesce(max(arrival_ts) <= (SELECT last_ts - INTERVAL 24 HOUR FROM span), true)
)
FROM result
