WITH
messages AS (FROM archived_messages),
-- include home_readings
result AS (
    SELECT home, activity_day, door_readings + infrared_readings AS readings,
        quantile_disc(readings, 0.5) OVER week AS usual_readings
    FROM daily_activity
    WINDOW week AS (
        PARTITION BY home ORDER BY activity_day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING
    )
    QUALIFY count(*) OVER week = 7 AND 2 * readings < usual_readings
)
FROM result
