WITH
messages AS (FROM archived_messages),
-- include minute_tracks
result AS (
    FROM moves
)
FROM result
