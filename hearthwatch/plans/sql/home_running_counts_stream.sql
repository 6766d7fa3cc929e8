WITH
-- include spells
result AS (
    SELECT DISTINCT epoch_ms(tick * 1000) AS tick, home, kind,
        count(*) OVER (PARTITION BY home, spell, kind ORDER BY tick) AS running_count
    FROM home_readings JOIN spell_ticks USING (home, tick)
    UNION ALL
    SELECT epoch_ms(expiry * 1000), home, '', 0 FROM spells WHERE expiry IS NOT NULL
)
FROM result
