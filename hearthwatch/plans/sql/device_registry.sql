WITH
-- include registries
result AS (
    FROM devices
)
FROM result
