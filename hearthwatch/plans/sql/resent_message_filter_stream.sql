WITH
result AS (
    SELECT msg_partition, msg_offset, arrival_ts, payload
    FROM (SELECT DISTINCT * FROM archived_messages)
    QUALIFY payload IS NULL OR coalesce(arrival_ts - INTERVAL 10 MINUTE > lag(arrival_ts) OVER (
        PARTITION BY payload ORDER BY arrival_ts, msg_partition, msg_offset
    ), true)
)
FROM result
