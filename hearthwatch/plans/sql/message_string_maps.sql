WITH
messages AS (FROM archived_messages),
-- include readings
result AS (
    SELECT DISTINCT msg_partition, msg_offset, entry_name,
        value_items[list_position(value_names, entry_name)] ->> '$' AS entry_text
    FROM (SELECT *, unnest(value_names) AS entry_name FROM decoded)
    WHERE entry_text IS NOT NULL
)
FROM result
