WITH
messages AS (FROM live_messages),
-- include minute_tracks
result AS (
    SELECT card_id, block, read_ts, sensor_id, location, flag, previous_read_ts, previous_flag
    FROM steps QUALIFY seq = max(seq) OVER (PARTITION BY card_id, block)
)
FROM result
