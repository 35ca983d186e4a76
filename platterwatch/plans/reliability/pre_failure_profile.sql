WITH used AS (SELECT DISTINCT * FROM dated_readings WHERE serial_number IS NOT NULL AND event_time IS NOT NULL)
SELECT failed.serial_number, failed_on, count(DISTINCT event_date) AS days_seen,
       avg(degrees) AS mean_s194, max(degrees) AS max_s194,
       max(s5_reallocated_sectors) - min(s5_reallocated_sectors) AS s5_growth,
       (failed_on - min(event_date) FILTER (
           s5_reallocated_sectors > 0 OR s187_uncorrectable_errors > 0 OR s188_command_timeouts > 0
           OR s197_pending_sectors > 0 OR s198_offline_sectors > 0
       ))::INTEGER AS warning_days
FROM (SELECT serial_number, min(event_date) AS failed_on FROM used WHERE failure GROUP BY ALL) AS failed
LEFT JOIN used ON used.serial_number = failed.serial_number AND failed_on - event_date BETWEEN 1 AND 14
GROUP BY failed.serial_number, failed_on
