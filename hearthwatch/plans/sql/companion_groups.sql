WITH RECURSIVE
-- include companions
linked AS (
    SELECT card_id, card_id AS other FROM cards
    UNION
    SELECT card_id, card_b
    FROM linked
    JOIN (SELECT card_a, card_b FROM pairs UNION SELECT card_b, card_a FROM pairs) ON other = card_a
),
result AS (
    SELECT card_id, card_id IN (SELECT card_id FROM cards WHERE flag = 0) AS is_older,
        min(other) AS group_id, count(*) AS group_size
    FROM linked GROUP BY card_id
)
FROM result
