WITH
messages AS (FROM archived_messages),
-- include home_readings
result AS (
    SELECT DISTINCT home, arrival_ts AS door_ts, arrival_ts + INTERVAL 10 MINUTE AS decided_at
    FROM home_readings door
    WHERE kind = 'mc' AND home IN (SELECT home FROM devices WHERE kind = 'hw')
        AND decided_at <= (SELECT last_ts FROM span)
        AND NOT EXISTS (
            FROM home_readings motion
            WHERE motion.home = door.home AND motion.kind = 'hw'
                AND motion.arrival_ts > door.arrival_ts
                AND motion.arrival_ts <= door.arrival_ts + INTERVAL 10 MINUTE
        )
)
FROM result
