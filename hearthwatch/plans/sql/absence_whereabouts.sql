WITH
messages AS (FROM archived_messages),
timeouts AS (SELECT [86400]),
-- include absences
seen AS (
    FROM position_readings JOIN sensors USING (sensor_id)
    WHERE card_id IN (SELECT card_id FROM cards WHERE flag = 0)
),
result AS (
    SELECT home, absent_from, residents.card_id AS older_id, read_ts AS seen_at, block, location,
        flag
    FROM absence_report
    LEFT JOIN (SELECT DISTINCT * FROM home_residents WHERE card_id IS NOT NULL) residents
        USING (home)
    LEFT JOIN seen
        ON seen.card_id = residents.card_id AND arrival_ts <= absent_from AND read_ts <= absent_from
    QUALIFY row_number() OVER (
        PARTITION BY home, absent_from, residents.card_id
        ORDER BY (read_ts, arrival_ts, msg_partition, msg_offset, flag, block, location) DESC
    ) = 1
)
FROM result
