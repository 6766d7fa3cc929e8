WITH
messages AS (FROM archived_messages),
-- include minute_tracks
result AS (
    SELECT * EXCLUDE (run, phase) FROM region_alarms
)
FROM result
