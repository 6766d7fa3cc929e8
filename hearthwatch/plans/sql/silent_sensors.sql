WITH
messages AS (FROM archived_messages),
-- include registries
-- include readings
listed AS (
    SELECT block, sensor_id, is_exit, heard_ts,
        coalesce(heard_ts > (SELECT last_ts FROM span) - INTERVAL 24 HOUR, false) AS works
    FROM (SELECT block, sensor_id, bool_or(flag = 1) AS is_exit FROM sensors GROUP BY ALL)
    LEFT JOIN (
        SELECT deveui AS sensor_id, max(arrival_ts) AS heard_ts
        FROM decoded WHERE app_id = 'A1515692508126' GROUP BY ALL
    ) USING (sensor_id)
),
result AS (
    SELECT block, sensor_id, is_exit, heard_ts AS last_ts,
        count(*) FILTER (works AND is_exit) OVER (PARTITION BY block) AS working_exits
    FROM listed
    QUALIFY NOT works
)
FROM result
