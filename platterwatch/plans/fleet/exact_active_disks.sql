-- What the sketches of active disks estimate.
SELECT window_days, ts, vault_id, count(*) AS readings, count(DISTINCT serial_number) AS disks
FROM windowed_readings
WHERE vault_id IS NOT NULL AND serial_number <> ''
GROUP BY ALL
