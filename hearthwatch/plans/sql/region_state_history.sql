WITH
messages AS (FROM archived_messages),
-- include minute_tracks
texts AS (
    SELECT card_id, block, seq,
        concat_ws(' ', sensor_id, strftime(read_ts, '%Y-%m-%d %H:%M:%S'), location, flag)
            AS own_text,
        lag(own_text) OVER (PARTITION BY card_id, block ORDER BY seq) AS text_before
    FROM steps
),
result AS (
    SELECT card_id, block, seq, accepted,
        last_value(own_text IGNORE NULLS) OVER track AS current_text,
        last_value(text_before IGNORE NULLS) OVER track AS previous_text
    FROM traced LEFT JOIN texts USING (card_id, block, seq)
    WINDOW track AS (PARTITION BY card_id, block ORDER BY seq)
)
FROM result
