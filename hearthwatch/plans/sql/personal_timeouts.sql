WITH
messages AS (FROM archived_messages),
timeouts AS (SELECT [86400]),
-- include absences
pauses AS (
    SELECT home, next_heard < cut AS is_learned, tick >= cut AS is_held_out,
        coalesce(next_heard, last_tick + 1) - tick AS length
    FROM (
        SELECT *, lead(tick) OVER (PARTITION BY home ORDER BY tick) AS next_heard,
            (SELECT last_tick FROM span) AS last_tick,
            (SELECT last_tick FROM span) - 4 * 86400 AS cut
        FROM heard
    )
),
chosen AS (
    SELECT home, max(length) FILTER (is_learned AND length > 3600 AND length <= 86400) AS longest,
        least(coalesce(longest + longest // 4, 86400), 86400) AS timeout_seconds
    FROM pauses GROUP BY home
),
result AS (
    SELECT home, timeout_seconds,
        count(*) FILTER (is_held_out AND length > 86400) AS absences,
        count(*) FILTER (is_held_out AND length > timeout_seconds AND length <= 86400)
            AS false_absences
    FROM pauses JOIN chosen USING (home) GROUP BY home, timeout_seconds
)
FROM result
