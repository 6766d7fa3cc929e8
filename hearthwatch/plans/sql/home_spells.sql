WITH
-- include spells
result AS (
    SELECT home, epoch_ms(first_tick * 1000) AS first_tick, epoch_ms(last_tick * 1000) AS last_tick,
        epoch_ms(expiry * 1000) AS expired_at, mc_count, hw_count
    FROM spells
)
FROM result
