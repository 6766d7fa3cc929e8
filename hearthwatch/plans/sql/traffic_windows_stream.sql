WITH
messages AS (FROM live_messages),
-- include readings
result AS (
    SELECT epoch_ms((epoch_us(arrival_ts) // 10000000 - back) * 10000) AS window_start, app_id,
        count(*) AS messages, count(DISTINCT deveui) AS devices
    FROM (SELECT arrival_ts, app_id, deveui, unnest(range(6)) AS back FROM decoded)
    GROUP BY ALL
)
FROM result
