WITH
-- include registries
-- include card_periods
result AS (
    FROM card_periods
)
FROM result
