WITH
messages AS (FROM archived_messages),
-- include home_readings
cutoff AS (SELECT last_ts - INTERVAL 24 HOUR FROM span),
result AS (
    SELECT home, deveui, max(arrival_ts) AS device_last_ts,
        max(max(arrival_ts)) OVER (PARTITION BY home) AS home_last_ts
    FROM devices LEFT JOIN presence_readings USING (deveui)
    GROUP BY home, deveui
    QUALIFY home_last_ts > (FROM cutoff) AND coalesce(device_last_ts <= (FROM cutoff), true)
)
FROM result
