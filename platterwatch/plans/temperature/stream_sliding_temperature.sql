SELECT epoch_ms((event_date - days_back)::TIMESTAMP) AS ts, vault_id,
       count(*) AS count, avg(degrees) AS mean_s194, coalesce(stddev_samp(degrees), 'NaN'::DOUBLE) AS stddev_s194
FROM complete_readings, (VALUES (0), (1), (2)) AS starts (days_back)
GROUP BY ALL
