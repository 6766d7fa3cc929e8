messages AS (FROM archived_messages),
-- include minute_tracks
gaps AS (
    SELECT *, date_diff('second', lag(read_ts) OVER track, read_ts) AS gap
    FROM transitions
    WINDOW track AS (PARTITION BY card_id, block ORDER BY seq)
),
in_bursts AS (
    SELECT *, count(*) FILTER (gap > 30) OVER (PARTITION BY card_id, block ORDER BY seq) AS burst
    FROM gaps
),
