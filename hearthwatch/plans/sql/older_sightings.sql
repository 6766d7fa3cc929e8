WITH
messages AS (FROM archived_messages),
-- include sightings
result AS (
    FROM sightings
)
FROM result
