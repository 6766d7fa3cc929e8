WITH
messages AS (FROM live_messages),
-- include home_readings
result AS (
    SELECT epoch_ms(tick * 1000) AS tick, home, kind, count(*) AS readings,
        count(DISTINCT deveui) AS devices
    FROM home_readings GROUP BY ALL
)
FROM result
