WITH
messages AS (FROM archived_messages),
-- include minute_tracks
result AS (
    SELECT card_id, block, stay_no, sensor_id, min(read_ts) AS first_ts, max(read_ts) AS last_ts,
        count(*) AS sightings
    FROM (
        SELECT *, count(*) FILTER (
            sensor_id IS DISTINCT FROM previous_sensor_id
            OR read_ts > previous_read_ts + INTERVAL 600 SECOND
        ) OVER (PARTITION BY card_id, block ORDER BY seq) AS stay_no
        FROM steps
    )
    GROUP BY ALL
)
FROM result
