SELECT epoch_ms(event_ms)::DATE AS event_date, vault_id::INTEGER AS vault_id,
       count(*) AS readings, count(DISTINCT serial_number) AS disks, count(*) FILTER (failure) AS failures,
       min(degrees) AS min_s194, max(degrees) AS max_s194
FROM feed_readings
WHERE feed = 'raw'
GROUP BY ALL
