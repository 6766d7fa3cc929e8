WITH
merged AS (
    SELECT *, false AS is_new FROM archived_messages
    UNION
    SELECT *, true FROM live_messages ANTI JOIN archived_messages USING (msg_partition, msg_offset)
),
result AS (
    SELECT arrival_ts::DATE AS arrival_day, msg_partition, count(*) AS messages,
        count(*) FILTER (is_new) AS added, min(msg_offset) AS first_offset,
        max(msg_offset) AS last_offset, coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes
    FROM merged GROUP BY ALL
)
FROM result
