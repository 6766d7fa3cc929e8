WITH
messages AS (FROM archived_messages),
-- include minute_tracks
result AS (
    SELECT card_id, block, seq, read_ts AS left_at, sensor_id,
        batch_start + INTERVAL 4 HOUR AS due_at
    FROM transitions gone
    WHERE mode = 'Leave' AND due_at <= (SELECT last_ts FROM span) AND NOT EXISTS (
        FROM transitions back
        WHERE back.card_id = gone.card_id AND back.block = gone.block AND back.mode = 'Enter'
            AND back.seq > gone.seq AND back.batch_start < gone.batch_start + INTERVAL 4 HOUR
    )
)
FROM result
