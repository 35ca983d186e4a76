SELECT event_date, vault_id, count(*) AS readings, count(DISTINCT serial_number) AS disks,
       count(DISTINCT serial_number) FILTER (failure) AS failed_disks,
       count(DISTINCT serial_number) FILTER (degrees >= 45) AS hot_disks,
       avg(degrees) AS mean_s194, max(degrees) AS max_s194
FROM (SELECT DISTINCT * FROM dated_readings)
WHERE event_time IS NOT NULL AND vault_id IS NOT NULL
GROUP BY ALL
