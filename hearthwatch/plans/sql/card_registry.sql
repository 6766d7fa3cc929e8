WITH
-- include registries
result AS (
    FROM cards
)
FROM result
