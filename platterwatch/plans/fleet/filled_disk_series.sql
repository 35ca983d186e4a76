WITH daily AS (
    SELECT serial_number, event_date, avg(degrees) AS mean,
           event_date - lag(event_date) OVER history AS gap, lag(avg(degrees)) OVER history AS earlier_mean
    FROM dated_readings
    WHERE serial_number IS NOT NULL AND event_time IS NOT NULL AND degrees IS NOT NULL
    GROUP BY serial_number, event_date
    WINDOW history AS (PARTITION BY serial_number ORDER BY event_date)
)
SELECT serial_number, event_date, mean AS temperature, false AS filled FROM daily
UNION ALL
SELECT serial_number, event_date - back::INTEGER, (earlier_mean * back + mean * (gap - back)) / gap, true
FROM daily JOIN range(1, 8) AS steps (back) ON back < gap AND gap <= 8
