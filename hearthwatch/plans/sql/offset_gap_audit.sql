WITH
offsets AS (
    SELECT msg_partition, msg_offset, min(arrival_ts) AS arrived
    FROM (FROM archived_messages UNION ALL FROM live_messages) GROUP BY ALL
),
result AS (
    SELECT msg_partition, msg_offset + 1 AS first_missing,
        lead(msg_offset) OVER in_order - 1 AS last_missing,
        lead(msg_offset) OVER in_order - 1 - msg_offset AS missing,
        arrived AS before_ts, lead(arrived) OVER in_order AS after_ts
    FROM offsets
    WINDOW in_order AS (PARTITION BY msg_partition ORDER BY msg_offset)
    QUALIFY missing > 0
)
FROM result
