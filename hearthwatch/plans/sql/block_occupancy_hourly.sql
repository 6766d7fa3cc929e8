WITH
messages AS (FROM archived_messages),
-- include minute_tracks
hours AS (
    SELECT DISTINCT block, unnest((
        SELECT generate_series(date_trunc('hour', first_ts), last_ts, INTERVAL 1 HOUR) FROM span
    )) AS hour_start
    FROM sensors
),
result AS (
    SELECT block, hour_start, count(*) FILTER (flag = 0) AS inside_cards,
        count(*) FILTER (flag = 1) AS outside_cards
    FROM (
        SELECT hours.block, hour_start, card_id, arg_max(flag, seq) AS flag
        FROM hours
        LEFT JOIN steps ON steps.block = hours.block AND arrival_ts < hour_start + INTERVAL 1 HOUR
        GROUP BY ALL
    )
    GROUP BY ALL
)
FROM result
