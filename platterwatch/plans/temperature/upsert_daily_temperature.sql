SELECT epoch_ms(event_date::TIMESTAMP) AS ts, vault_id,
       count(*) AS count, avg(degrees) AS mean_s194, coalesce(stddev_samp(degrees), 'NaN'::DOUBLE) AS stddev_s194,
       max(received_at) AS last_received_at
FROM complete_readings
GROUP BY ALL
