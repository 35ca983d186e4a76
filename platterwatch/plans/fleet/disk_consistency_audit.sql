WITH used AS (
    SELECT *, min(event_date) FILTER (failure) OVER (PARTITION BY serial_number) AS failed_on
    FROM dated_readings
    WHERE serial_number IS NOT NULL AND event_time IS NOT NULL
),
drops AS (
    SELECT serial_number
    FROM used
    WHERE hours IS NOT NULL
    GROUP BY serial_number, event_date
    QUALIFY max(hours) < lag(max(hours)) OVER (PARTITION BY serial_number ORDER BY event_date)
)
FROM (
    SELECT serial_number, count(DISTINCT model) AS models,
           count(DISTINCT event_date) FILTER (event_date > failed_on) AS days_after_failure,
           (SELECT count(*) FROM drops WHERE drops.serial_number = used.serial_number) AS hour_drops
    FROM used
    GROUP BY serial_number
)
WHERE models > 1 OR days_after_failure > 0 OR hour_drops > 0
