WITH
messages AS (FROM archived_messages),
timeouts AS (SELECT [86400]),
-- include absences
result AS (
    FROM absence_report
)
FROM result
