WITH
messages AS (FROM archived_messages),
-- include registries
-- include readings
sent AS (
    SELECT 'presence' AS job, deveui, msg_partition, msg_offset, arrival_ts FROM presence_readings
    UNION ALL
    SELECT 'region', sensor_id, msg_partition, msg_offset, arrival_ts FROM position_readings
),
known AS (
    SELECT 'presence' AS job, deveui FROM devices UNION SELECT 'region', sensor_id FROM sensors
),
result AS (
    SELECT job, deveui, count(DISTINCT (msg_partition, msg_offset)) AS messages,
        min(arrival_ts) AS first_ts, max(arrival_ts) AS last_ts,
        bool_or(EXISTS (
            FROM known
            WHERE known.job = sent.job AND trim(lower(known.deveui), ' ') = trim(sent.deveui, ' ')
        )) AS near_match
    FROM sent ANTI JOIN known USING (job, deveui)
    GROUP BY job, deveui
)
FROM result
