WITH
messages AS (FROM archived_messages),
timeouts AS (SELECT [86400]),
-- include absences
-- include metrics
heard_devices AS (
    SELECT DISTINCT home, absent_from, deveui, kind
    FROM absence_report JOIN home_readings USING (home)
    WHERE epoch_ms(tick * 1000) <= last_heard
),
latest_levels AS (
    SELECT home, absent_from, kind, amount
    FROM heard_devices LEFT JOIN metrics ON device_id = deveui
        AND metric = 'battery' AND amount BETWEEN 0 AND 100 AND record_ts <= absent_from
    QUALIFY row_number() OVER (
        PARTITION BY home, absent_from, deveui, kind ORDER BY record_ts DESC, record_id DESC
    ) = 1
),
result AS (
    SELECT home, absent_from,
        CASE
            WHEN door_only IS NULL THEN 'never_heard'
            WHEN best_battery <= 10 AND all_report THEN 'flat_battery'
            WHEN door_only AND has_detector THEN 'went_out'
            ELSE 'unexplained'
        END AS cause,
        best_battery
    FROM absence_report
    LEFT JOIN (
        SELECT home, absent_from, max(amount) AS best_battery,
            count(amount) = count(*) AS all_report, bool_or(kind = 'hw') AS has_detector
        FROM latest_levels GROUP BY ALL
    ) USING (home, absent_from)
    LEFT JOIN (
        SELECT home, epoch_ms(tick * 1000) AS last_heard, bool_and(kind = 'mc') AS door_only
        FROM home_readings GROUP BY ALL
    ) USING (home, last_heard)
)
FROM result
