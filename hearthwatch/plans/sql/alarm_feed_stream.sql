WITH
from_homes AS (
-- include ../presence_alarm_stream
),
from_blocks AS (
-- include ../region_alarm_stream
),
result AS (
    SELECT time_ms, event_type, address, older_id, card_id, sensor_id, mode, ts
    FROM (FROM from_homes UNION ALL BY NAME FROM from_blocks)
)
FROM result
