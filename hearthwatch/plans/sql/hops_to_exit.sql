WITH RECURSIVE
messages AS (FROM archived_messages),
-- include minute_tracks
ways AS (
    SELECT block, sensor_id, 0 AS hops, sensor_id AS way_out,
        count(*) OVER (PARTITION BY block) AS longest
    FROM sensors QUALIFY flag = 1
    UNION
    SELECT ways.block, from_sensor, hops + 1, way_out, longest
    FROM ways JOIN moves ON moves.block = ways.block AND to_sensor = ways.sensor_id
    WHERE moves.moves >= 3 AND hops < longest
),
result AS (
    SELECT block, sensor_id, min(hops) AS hops, arg_min(way_out, (hops, way_out)) AS nearest_exit
    FROM sensors LEFT JOIN ways USING (block, sensor_id)
    GROUP BY block, sensor_id
)
FROM result
