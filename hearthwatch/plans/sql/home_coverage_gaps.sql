WITH
-- include registries
known AS (SELECT home FROM devices UNION SELECT home FROM home_residents WHERE home IS NOT NULL),
result AS (
    SELECT home, unnest(['no_door', 'no_infrared', 'no_watched_card']) AS gap FROM known
    EXCEPT
    SELECT home, if(kind = 'mc', 'no_door', 'no_infrared') FROM devices
    WHERE deveui = lower(deveui) AND regexp_full_match(deveui, '[^\p{Z}\p{C}"'']+')
    EXCEPT
    SELECT home, 'no_watched_card' FROM home_residents JOIN cards USING (card_id) WHERE flag = 0
)
FROM result
