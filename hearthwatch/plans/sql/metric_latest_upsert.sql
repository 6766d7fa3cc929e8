WITH
-- include metrics
result AS (
    SELECT device_id, metric, metric_text, record_ts, record_id
    FROM metrics WHERE device_id IS NOT NULL AND record_ts IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY device_id, metric ORDER BY record_ts DESC, record_id DESC
    ) = 1
)
FROM result
