WITH
-- include bursts
result AS (
    SELECT card_id, block, min(seq) AS first_seq, min(read_ts) AS first_ts, max(read_ts) AS last_ts,
        count(*) AS transitions, count(DISTINCT sensor_id) AS sensors,
        arg_max(mode, seq) AS final_mode
    FROM in_bursts
    GROUP BY card_id, block, burst HAVING count(*) >= 3
)
FROM result
