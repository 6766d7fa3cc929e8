-- Needs "cards".
card_edits AS (
    SELECT card_id, changed_at, CASE WHEN change_type = 'put' THEN flag END AS flag
    FROM card_changes
    WHERE card_id IS NOT NULL AND changed_at IS NOT NULL
        AND (change_type = 'drop' OR (change_type = 'put' AND flag IS NOT NULL))
    QUALIFY row_number() OVER (PARTITION BY card_id, changed_at ORDER BY change_id DESC) = 1
    UNION ALL SELECT card_id, NULL, min(flag) FROM cards GROUP BY card_id
),
card_periods AS (
    SELECT card_id, flag, changed_at AS valid_from,
        lead(changed_at) OVER (PARTITION BY card_id ORDER BY changed_at NULLS FIRST) AS valid_to
    FROM (
        FROM card_edits
        QUALIFY flag IS DISTINCT FROM
            lag(flag) OVER (PARTITION BY card_id ORDER BY changed_at NULLS FIRST)
    )
    QUALIFY flag IS NOT NULL
),
