WITH
messages AS (FROM archived_messages),
-- include readings
result AS (
    SELECT app_id, member_name,
        CASE json_type(top_values[list_position(top_names, member_name)])
            WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'OBJECT' THEN 'object'
            WHEN 'ARRAY' THEN 'array' WHEN 'NULL' THEN 'null' ELSE 'number'
        END AS json_type,
        count(*) AS messages, min(arrival_ts) AS first_ts, max(arrival_ts) AS last_ts
    FROM (SELECT *, unnest(list_distinct(top_names)) AS member_name FROM decoded)
    GROUP BY ALL
)
FROM result
