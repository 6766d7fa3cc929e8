WITH RECURSIVE
messages AS (FROM archived_messages),
-- include minute_tracks
spots AS (SELECT block, sensor_id, bool_or(flag = 1) AS is_exit FROM sensors GROUP BY ALL),
chances AS (
    SELECT block, sensor_id, 0 AS step, is_exit::DOUBLE AS risk FROM spots
    UNION ALL
    SELECT spots.block, spots.sensor_id, step + 1,
        if(is_exit, 1, coalesce(sum(move_share * risk), 0))
    FROM spots
    LEFT JOIN moves ON moves.block = spots.block AND from_sensor = spots.sensor_id
    JOIN chances
        ON chances.block = spots.block AND chances.sensor_id = coalesce(to_sensor, spots.sensor_id)
    WHERE step < 10
    GROUP BY spots.block, spots.sensor_id, step, is_exit
),
result AS (
    SELECT block, sensor_id, risk FROM chances WHERE step = 10
)
FROM result
