WITH
skipped AS (
    SELECT msg_partition, max(msg_offset) AS last_skipped
    FROM live_messages
    WHERE arrival_ts < (SELECT min(arrival_ts) + INTERVAL 5 MINUTE FROM live_messages)
    GROUP BY msg_partition
),
result AS (
    SELECT msg_partition, msg_offset, payload
    FROM live_messages LEFT JOIN skipped USING (msg_partition)
    WHERE last_skipped IS NULL OR msg_offset > last_skipped
)
FROM result
