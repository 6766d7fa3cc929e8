WITH
messages AS (FROM live_messages),
-- include minute_tracks
result AS (
    SELECT * EXCLUDE (run, phase, block) FROM region_alarms
)
FROM result
