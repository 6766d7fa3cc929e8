-- Needs "messages" and "timeouts".
-- include home_readings
heard AS (
    SELECT home, tick FROM home_readings
    UNION SELECT home, (SELECT first_tick FROM span) AS tick FROM devices WHERE tick IS NOT NULL
),
absences AS (
    SELECT *, (absent_through - origin) // 3 - (absent_since - 1 - origin) // 3 AS alarms
    FROM (
        SELECT *, last_heard + timeout AS absent_since, (SELECT first_tick FROM span) AS origin,
            coalesce(next_heard - 1, (SELECT last_tick FROM span)) AS absent_through
        FROM (
            SELECT home, tick AS last_heard,
                lead(tick) OVER (PARTITION BY home ORDER BY tick) AS next_heard,
                unnest((FROM timeouts)) AS timeout
            FROM heard
        )
    )
    WHERE absent_since <= absent_through
),
absence_report AS (
    SELECT home, epoch_ms(last_heard * 1000) AS last_heard,
        epoch_ms(absent_since * 1000) AS absent_from, epoch_ms(next_heard * 1000) AS back_at, alarms
    FROM absences
),
presence_alarms AS (
    SELECT tick * 1000 AS time_ms, 2 AS event_type, home AS address, 'tbd' AS older_id
    FROM (SELECT *, unnest(generate_series(absent_since, absent_through)) AS tick FROM absences)
    WHERE (tick - origin) % 3 = 0
),
