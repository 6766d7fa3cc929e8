WITH
messages AS (FROM archived_messages),
-- include readings
result AS (
    FROM position_readings
)
FROM result
