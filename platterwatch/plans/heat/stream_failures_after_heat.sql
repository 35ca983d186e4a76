WITH used AS (SELECT DISTINCT * FROM dated_readings WHERE serial_number IS NOT NULL AND event_time IS NOT NULL)
SELECT failed.reading_id AS failure_reading_id, hot.reading_id AS hot_reading_id, failed.serial_number,
       failed.event_time AS failed_at, hot.event_time AS hot_at, hot.degrees AS hot_s194
FROM (FROM used WHERE failure) AS failed
LEFT JOIN (FROM used WHERE degrees >= 45) AS hot
       ON hot.serial_number = failed.serial_number
      AND epoch_us(failed.event_time) - epoch_us(hot.event_time) BETWEEN 1 AND 72 * 3600000000
