SELECT *, 36500 * failures / disk_days AS annual_rate_percent
FROM (
    SELECT model, count(DISTINCT serial_number) AS disks, count(DISTINCT (serial_number, event_date)) AS disk_days,
           count(DISTINCT (serial_number, event_date)) FILTER (failure) AS failures
    FROM dated_readings
    WHERE model IS NOT NULL AND serial_number IS NOT NULL AND event_time IS NOT NULL
    GROUP BY model
)
