WITH
-- include registries
result AS (
    FROM sensors
)
FROM result
