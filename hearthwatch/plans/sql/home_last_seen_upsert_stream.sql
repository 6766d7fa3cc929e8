WITH
messages AS (FROM archived_messages),
-- include home_readings
result AS (
    SELECT home, max(arrival_ts) FILTER (kind = 'mc') AS last_door_ts,
        max(arrival_ts) FILTER (kind = 'hw') AS last_infrared_ts, count(arrival_ts) AS readings
    FROM (SELECT DISTINCT home FROM devices) LEFT JOIN home_readings USING (home)
    GROUP BY home
)
FROM result
