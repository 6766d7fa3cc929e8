messages AS (FROM archived_messages),
-- include registries
-- include readings
listed AS (
    SELECT DISTINCT msg_partition, msg_offset, arrival_ts, card_id
    FROM position_readings SEMI JOIN cards USING (card_id)
),
pairs AS (
    SELECT a.card_id AS card_a, b.card_id AS card_b,
        count(DISTINCT a.arrival_ts::DATE) AS meeting_days, count(*) AS messages,
        max(a.arrival_ts) AS last_ts
    FROM listed a JOIN listed b USING (msg_partition, msg_offset)
    WHERE a.card_id < b.card_id
    GROUP BY ALL HAVING meeting_days >= 3
),
