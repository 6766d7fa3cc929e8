-- include sightings
batched AS (
    SELECT *, 0 AS run, 0 AS phase, epoch_us(arrival_ts) // 60000000 * 60 AS batch FROM sightings
),
-- include tracks
