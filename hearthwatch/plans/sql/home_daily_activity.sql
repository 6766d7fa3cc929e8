WITH
messages AS (FROM archived_messages),
-- include home_readings
result AS (
    FROM daily_activity
)
FROM result
