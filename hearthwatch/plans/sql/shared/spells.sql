messages AS (FROM live_messages),
timeouts AS (SELECT [10]),
-- include absences
spell_ticks AS (
    SELECT home, tick, count(*) FILTER (gap > 10) OVER (PARTITION BY home ORDER BY tick) AS spell
    FROM (SELECT *, tick - lag(tick) OVER (PARTITION BY home ORDER BY tick) AS gap FROM heard)
),
spells AS (
    SELECT home, spell, min(tick) AS first_tick, max(tick) AS last_tick,
        CASE WHEN max(tick) + 10 <= (SELECT last_tick FROM span) THEN max(tick) + 10 END AS expiry,
        count(*) FILTER (kind = 'mc') AS mc_count, count(*) FILTER (kind = 'hw') AS hw_count
    FROM spell_ticks LEFT JOIN home_readings USING (home, tick)
    GROUP BY home, spell
),
