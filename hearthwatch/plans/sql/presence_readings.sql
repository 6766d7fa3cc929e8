WITH
messages AS (FROM live_messages),
-- include readings
result AS (
    FROM presence_readings
)
FROM result
