WITH delivered AS (
    SELECT *, make_timestamp(epoch_us(received_at))::DATE AS delivery, epoch_ms(event_ms)::DATE AS day
    FROM cleaned_readings
),
deliveries AS (SELECT delivery, max(day) AS latest_day FROM delivered GROUP BY ALL)
SELECT epoch_ms(day::TIMESTAMP) AS ts, vault_id,
       count(*) AS count, avg(degrees) AS mean_s194, coalesce(stddev_samp(degrees), 'NaN'::DOUBLE) AS stddev_s194
FROM delivered
WHERE vault_id BETWEEN 1000 AND 1020
  AND NOT EXISTS (FROM deliveries WHERE deliveries.delivery < delivered.delivery AND latest_day > day)
GROUP BY ALL
