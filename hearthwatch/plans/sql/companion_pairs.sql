WITH
-- include companions
result AS (
    FROM pairs
)
FROM result
