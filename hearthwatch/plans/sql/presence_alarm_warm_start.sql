WITH
messages AS (FROM archived_messages UNION ALL FROM live_messages),
-- include home_readings
heard AS (
    SELECT home, tick FROM home_readings
    UNION
    SELECT home, (SELECT epoch_us(min(arrival_ts)) // 1000000 FROM archived_messages) FROM devices
),
asked AS (
    SELECT DISTINCT home, unnest((
        SELECT generate_series(
            epoch_us(min(arrival_ts)) // 1000000 + 3, epoch_us(max(arrival_ts)) // 1000000, 3
        )
        FROM live_messages
    )) AS tick
    FROM devices
),
result AS (
    SELECT asked.tick * 1000 AS time_ms, 2 AS event_type, asked.home AS address, 'tbd' AS older_id
    FROM asked ASOF JOIN heard ON asked.home = heard.home AND asked.tick >= heard.tick
    WHERE asked.tick - heard.tick >= 86400
)
FROM result
