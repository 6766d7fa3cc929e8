WITH
-- include spells
live AS (
    SELECT home, spell, unnest(generate_series(first_tick, last_tick + 9)) AS tick FROM spells
),
counted AS (
    SELECT home, tick, sum(n) FILTER (kind = 'mc') AS mc, sum(n) FILTER (kind = 'hw') AS hw
    FROM (
        SELECT home, tick, kind, 1 AS n FROM home_readings
        UNION ALL SELECT home, (SELECT first_tick FROM span), kind, 0 FROM devices
    )
    GROUP BY ALL
),
result AS (
    SELECT epoch_ms(tick * 1000) AS tick, home,
        (sum(mc) OVER so_far)::BIGINT AS mc_count, (sum(hw) OVER so_far)::BIGINT AS hw_count
    FROM live LEFT JOIN counted USING (home, tick)
    WHERE tick <= (SELECT last_tick FROM span)
    WINDOW so_far AS (PARTITION BY home, spell ORDER BY tick)
)
FROM result
