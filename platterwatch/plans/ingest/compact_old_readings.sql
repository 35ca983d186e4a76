SELECT ts, serial_number, count(*) AS readings, count(*) FILTER (failure) AS failures,
       min(degrees) AS min_s194, max(degrees) AS max_s194, avg(degrees) AS mean_s194, max(hours) AS max_hours
FROM windowed_readings
WHERE window_days = 23 AND serial_number IS NOT NULL
  AND ts + size_ms <= (SELECT max(event_ms) FROM dated_readings)
GROUP BY ALL
