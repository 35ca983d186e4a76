SELECT serial_number, min(event_date) AS first_date, max(event_date) AS last_date,
       count(*)::INTEGER AS hot_days, max(peak) AS max_s194
FROM (
    SELECT serial_number, event_date, max(degrees) AS peak,
           event_date - row_number() OVER (PARTITION BY serial_number ORDER BY event_date)::INTEGER AS run
    FROM dated_readings
    WHERE serial_number IS NOT NULL AND event_time IS NOT NULL AND degrees >= 45
    GROUP BY serial_number, event_date
)
GROUP BY serial_number, run
HAVING hot_days >= 3
