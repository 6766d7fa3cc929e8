WITH
messages AS (FROM archived_messages),
-- include minute_tracks
result AS (
    SELECT gone.card_id, gone.block, gone.seq, gone.read_ts AS left_at, gone.sensor_id AS left_by,
        back.read_ts AS returned_at, back.sensor_id AS returned_by,
        date_diff('second', gone.read_ts, back.read_ts) AS away_seconds
    FROM (FROM transitions WHERE mode = 'Leave') gone
    ASOF LEFT JOIN (FROM transitions WHERE mode = 'Enter') back
        ON gone.card_id = back.card_id AND gone.block = back.block AND gone.seq < back.seq
)
FROM result
