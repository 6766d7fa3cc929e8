WITH
messages AS (FROM archived_messages),
-- include minute_tracks
skipped_sightings AS (
    SELECT *, last_value(
        CASE WHEN accepted THEN struct_pack(sensor_id, arrival_ts, read_ts, flag) END IGNORE NULLS
    ) OVER (PARTITION BY card_id, block ORDER BY seq) AS held
    FROM traced
    QUALIFY NOT accepted
),
unfrozen AS (
    SELECT *, read_ts = max(read_ts) OVER (PARTITION BY card_id, block, held ORDER BY seq) AS counts
    FROM skipped_sightings
    WHERE held.read_ts >= held.arrival_ts + INTERVAL 5 MINUTE
),
result AS (
    SELECT card_id, block, held.sensor_id AS sensor_id, held.arrival_ts AS frozen_at,
        held.read_ts AS frozen_until,
        count(DISTINCT (msg_partition, msg_offset, flag, location)) AS skipped,
        count(*) FILTER (counts AND xor(flag, side) = 1) AS missed_crossings
    FROM (
        SELECT *, coalesce(
            lag(flag) OVER (PARTITION BY card_id, block, held, counts ORDER BY seq), held.flag
        ) AS side
        FROM unfrozen
    )
    GROUP BY ALL
)
FROM result
