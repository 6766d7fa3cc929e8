WITH
-- include registries
-- include card_periods
result AS (
    SELECT card_id, flag, changed_at FROM card_edits
    QUALIFY row_number() OVER (PARTITION BY card_id ORDER BY changed_at DESC NULLS LAST) = 1
        AND flag IS NOT NULL
)
FROM result
