WITH
messages AS (
    FROM archived_messages
    UNION ALL FROM live_messages ANTI JOIN archived_messages USING (msg_partition, msg_offset)
),
-- include sightings
batched AS (
    SELECT *, 0 AS run, epoch_us(arrival_ts) // 60000000 * 60 AS batch, NOT EXISTS (
        FROM archived_messages old
        WHERE old.msg_partition = sightings.msg_partition AND old.msg_offset = sightings.msg_offset
    ) AS phase
    FROM sightings
),
-- include tracks
result AS (
    SELECT * EXCLUDE (run, phase, block) FROM region_alarms WHERE phase
)
FROM result
