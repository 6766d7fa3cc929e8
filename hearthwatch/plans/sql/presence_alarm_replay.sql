WITH
messages AS (FROM live_messages),
timeouts AS (SELECT [10]),
-- include absences
result AS (
    FROM presence_alarms
)
FROM result
