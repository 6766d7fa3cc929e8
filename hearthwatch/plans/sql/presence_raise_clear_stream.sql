WITH
messages AS (FROM archived_messages),
timeouts AS (SELECT [86400]),
-- include absences
result AS (
    SELECT home, epoch_ms(absent_since * 1000) AS tick, 'raised' AS notice,
        absent_since - last_heard AS silent_seconds
    FROM absences
    UNION ALL
    SELECT home, epoch_ms(next_heard * 1000), 'cleared', next_heard - last_heard
    FROM absences WHERE next_heard IS NOT NULL
)
FROM result
