WITH
messages AS (FROM archived_messages),
-- include minute_tracks
result AS (
    SELECT card_id, block, seq, read_ts, sensor_id
    FROM transitions gone
    WHERE mode = 'Leave' AND NOT EXISTS (
        FROM position_readings escort JOIN cards USING (card_id)
        WHERE cards.flag = 1 AND escort.sensor_id = gone.sensor_id
            AND escort.card_id <> gone.card_id
            AND abs(date_diff('second', escort.read_ts, gone.read_ts)) <= 60
    )
)
FROM result
