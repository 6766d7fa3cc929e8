WITH
-- include bursts
result AS (
    SELECT card_id, block, min(seq) AS first_seq, arg_max(mode, seq) AS mode,
        min(read_ts) AS began_at, max(read_ts) AS settled_at, arg_max(sensor_id, seq) AS sensor_id,
        count(*) AS transitions
    FROM in_bursts
    GROUP BY card_id, block, burst
    HAVING arg_min(in_bursts.mode, seq) = arg_max(in_bursts.mode, seq)
)
FROM result
