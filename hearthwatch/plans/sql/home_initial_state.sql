WITH
-- include registries
result AS (
    SELECT home, max(0::BIGINT) FILTER (kind = 'mc') AS mc_count,
        max(0::BIGINT) FILTER (kind = 'hw') AS hw_count, count(DISTINCT deveui) AS devices
    FROM devices GROUP BY home
)
FROM result
