-- include registries
-- include readings
home_readings AS (
    SELECT home, kind, deveui, arrival_ts, epoch_us(arrival_ts) // 1000000 AS tick
    FROM presence_readings JOIN devices USING (deveui)
),
daily_activity AS (
    SELECT home, activity_day,
        count(*) FILTER (kind = 'mc') AS door_readings,
        count(*) FILTER (kind = 'hw') AS infrared_readings,
        count(DISTINCT hour(arrival_ts))::INTEGER AS active_hours,
        min(arrival_ts) AS first_ts, max(arrival_ts) AS last_ts
    FROM (
        SELECT DISTINCT home, unnest((
            SELECT generate_series(first_ts::DATE, last_ts::DATE, INTERVAL 1 DAY) FROM span
        ))::DATE AS activity_day
        FROM devices
    )
    LEFT JOIN (SELECT *, arrival_ts::DATE AS activity_day FROM home_readings)
        USING (home, activity_day)
    GROUP BY ALL
),
