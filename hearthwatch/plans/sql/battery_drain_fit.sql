WITH
-- include metrics
levels AS (
    SELECT *, (epoch_us(record_ts) - epoch_us(max(record_ts) OVER (PARTITION BY device_id)))
        / 86400e6 AS days
    FROM metrics
    WHERE metric = 'battery' AND device_id IS NOT NULL AND record_ts IS NOT NULL
        AND amount BETWEEN 0 AND 100
),
result AS (
    SELECT device_id, count(*) AS reports, max(record_ts) AS last_ts,
        -regr_slope(amount, days) AS drain_per_day, regr_intercept(amount, days) AS fitted_level
    FROM levels GROUP BY device_id HAVING count(DISTINCT record_ts) >= 3
)
FROM result
