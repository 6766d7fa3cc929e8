-- Needs "batched": sightings with "batch" (epoch seconds), "run" (which tracks apart) and
-- "phase" (which goes before the batch in the order).
traced AS (
    SELECT *, row_number() OVER track AS seq, coalesce(
        read_ts >= max(read_ts) OVER (track ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true
    ) AS accepted
    FROM batched
    WINDOW track AS (
        PARTITION BY run, card_id, block
        ORDER BY phase, batch, read_ts, arrival_ts, msg_partition, msg_offset, flag, location
    )
),
steps AS (
    SELECT *, lag(flag) OVER track AS previous_flag, lag(read_ts) OVER track AS previous_read_ts,
        lag(sensor_id) OVER track AS previous_sensor_id
    FROM traced WHERE accepted
    WINDOW track AS (PARTITION BY run, card_id, block ORDER BY seq)
),
transitions AS (
    SELECT run, phase, card_id, block,
        row_number() OVER (PARTITION BY run, card_id, block ORDER BY steps.seq) AS seq,
        epoch_ms(batch * 1000) AS batch_start, read_ts, sensor_id, location,
        if(flag = 1, 'Leave', 'Enter') AS mode, previous_sensor_id
    FROM steps WHERE xor(flag, previous_flag) = 1
),
region_alarms AS (
    SELECT run, phase, epoch_ms(batch_start) + 60000 AS time_ms, 1 AS event_type, card_id, block,
        sensor_id, mode, strftime(read_ts, '%Y-%m-%d %H:%M:%S') AS ts
    FROM transitions
    WINDOW
        forwards AS (PARTITION BY run, phase, card_id, block, batch_start ORDER BY read_ts, seq),
        backwards AS (
            PARTITION BY run, phase, card_id, block, batch_start ORDER BY read_ts DESC, seq
        )
    QUALIFY row_number() OVER backwards = 1
        OR (row_number() OVER forwards = 1 AND mode <> first_value(mode) OVER backwards)
),
moves AS (
    SELECT block, previous_sensor_id AS from_sensor, sensor_id AS to_sensor, count(*) AS moves,
        count(DISTINCT card_id) AS cards,
        count(*) / sum(count(*)) OVER (PARTITION BY block, previous_sensor_id) AS move_share
    FROM steps
    WHERE sensor_id <> previous_sensor_id AND read_ts <= previous_read_ts + INTERVAL 600 SECOND
    GROUP BY block, previous_sensor_id, sensor_id
),
