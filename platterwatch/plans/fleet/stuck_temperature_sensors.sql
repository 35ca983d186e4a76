SELECT serial_number, min(event_date) AS first_date, max(event_date) AS last_date, count(*) AS days,
       low AS stuck_s194
FROM (
    SELECT *,
           row_number() OVER (PARTITION BY serial_number ORDER BY event_date)
               - row_number() OVER (PARTITION BY serial_number, low, high ORDER BY event_date) AS spell
    FROM (
        SELECT serial_number, event_date, min(degrees) AS low, max(degrees) AS high
        FROM dated_readings
        WHERE serial_number IS NOT NULL AND event_time IS NOT NULL AND degrees IS NOT NULL
        GROUP BY serial_number, event_date
    )
)
WHERE low = high
GROUP BY serial_number, low, spell
HAVING count(*) >= 7
