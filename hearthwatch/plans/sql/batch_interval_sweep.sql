WITH
messages AS (FROM archived_messages),
-- include sightings
intervals AS (SELECT [1, 10, 60, 600, 3600]),
batched AS (
    SELECT *, 0 AS phase, epoch_us(arrival_ts) // 1000000 // run * run AS batch
    FROM (SELECT *, unnest((FROM intervals)) AS run FROM sightings)
),
-- include tracks
result AS (
    SELECT interval_seconds,
        (SELECT count(*) FROM traced WHERE run = interval_seconds) AS sightings,
        (SELECT count(*) FROM traced WHERE run = interval_seconds AND NOT accepted) AS skipped,
        (SELECT count(*) FROM transitions WHERE run = interval_seconds) AS transitions,
        (SELECT count(*) FROM region_alarms WHERE run = interval_seconds) AS alarms
    FROM (SELECT unnest((FROM intervals)) AS interval_seconds)
)
FROM result
