WITH
messages AS (FROM archived_messages),
-- include minute_tracks
result AS (
    SELECT block, sensor_id, count(*) AS sightings, count(*) FILTER (NOT accepted) AS skipped,
        min(delay) AS min_lag, list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_lag,
        max(delay) AS max_lag
    FROM (SELECT *, date_diff('second', read_ts, arrival_ts) AS delay FROM traced)
    GROUP BY block, sensor_id
)
FROM result
