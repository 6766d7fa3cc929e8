WITH
-- include metrics
result AS (
    SELECT record_ts::DATE AS record_day, device_type_id, metric, count(*) AS reports,
        count(amount) AS numeric_reports, min(amount) AS min_value, max(amount) AS max_value,
        avg(amount) AS mean_value
    FROM metrics WHERE record_ts IS NOT NULL GROUP BY ALL
)
FROM result
