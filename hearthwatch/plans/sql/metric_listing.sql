WITH
-- include metrics
result AS (
    SELECT * EXCLUDE (amount) FROM metrics
)
FROM result
