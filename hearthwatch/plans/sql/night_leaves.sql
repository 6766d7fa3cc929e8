WITH
messages AS (FROM archived_messages),
-- include minute_tracks
result AS (
    SELECT card_id, (local_ts - INTERVAL 12 HOUR)::DATE AS night, count(*) AS leaves,
        count(DISTINCT block) AS blocks, min(read_ts) AS first_left_at, max(read_ts) AS last_left_at
    FROM (SELECT *, read_ts + INTERVAL 8 HOUR AS local_ts FROM transitions)
    WHERE mode = 'Leave' AND (hour(local_ts) >= 22 OR hour(local_ts) < 6)
    GROUP BY ALL
)
FROM result
