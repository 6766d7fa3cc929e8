WITH
messages AS (FROM archived_messages),
-- include sightings
batched AS (
    SELECT *, 0 AS phase,
        count(*) FILTER (idle > 86400) OVER (PARTITION BY card_id, block ORDER BY batch) AS run
    FROM (
        SELECT *, epoch_us(arrival_ts) // 60000000 * 60 AS batch,
            batch - lag(batch) OVER (PARTITION BY card_id, block ORDER BY batch) AS idle
        FROM sightings
    )
),
-- include tracks
result AS (
    SELECT card_id, block, batch_start, read_ts, sensor_id, mode FROM transitions
)
FROM result
