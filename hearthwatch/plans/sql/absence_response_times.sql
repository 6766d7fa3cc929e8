WITH
messages AS (FROM archived_messages),
timeouts AS (SELECT [86400]),
-- include absences
result AS (
    SELECT absent.home, absent_from, back_at, check_id,
        (epoch_us(checked_at) - epoch_us(absent_from)) // 1000000 AS wait_seconds, needed_help
    FROM absence_report absent
    LEFT JOIN welfare_checks visit ON visit.home = absent.home AND checked_at >= absent_from
        AND checked_at < coalesce(back_at, 'infinity')
    QUALIFY row_number() OVER (
        PARTITION BY absent.home, absent_from ORDER BY checked_at, check_id
    ) = 1
)
FROM result
