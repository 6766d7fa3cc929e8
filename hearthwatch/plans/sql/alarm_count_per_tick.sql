WITH
messages AS (FROM live_messages),
timeouts AS (SELECT [10]),
-- include absences
result AS (
    SELECT epoch_ms(tick * 1000) AS tick, count(home) AS absent_homes,
        count(home) FILTER ((tick - first_tick) % 3 = 0) AS alarms
    FROM (SELECT first_tick, unnest(generate_series(first_tick, last_tick)) AS tick FROM span)
    LEFT JOIN absences ON tick BETWEEN absent_since AND absent_through
    GROUP BY ALL
)
FROM result
