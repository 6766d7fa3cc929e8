WITH
messages AS (FROM archived_messages),
timeouts AS (SELECT [10, 60, 3600, 21600, 43200, 86400]),
-- include absences
result AS (
    SELECT timeout AS timeout_seconds, count(home) AS absences, count(DISTINCT home) AS homes,
        coalesce(sum(absent_through - absent_since + 1), 0)::BIGINT AS absent_seconds,
        coalesce(sum(alarms), 0)::BIGINT AS alarms
    FROM (SELECT unnest((FROM timeouts)) AS timeout) LEFT JOIN absences USING (timeout)
    GROUP BY timeout
)
FROM result
