SELECT serial_number, event_time AS last_seen,
       lead(event_time) OVER (PARTITION BY serial_number ORDER BY event_time) AS resumed_at,
       count(*) FILTER (failure) > 0 AS after_failure
FROM disk_readings
WHERE serial_number IS NOT NULL AND event_time IS NOT NULL
GROUP BY serial_number, event_time
QUALIFY epoch_us(coalesce(resumed_at, max(event_time) OVER ())) - epoch_us(event_time) > 72 * 3600000000
