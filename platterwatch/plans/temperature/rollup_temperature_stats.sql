SELECT window_days, floor(event_ms / size_ms)::BIGINT * size_ms AS ts, vault_id,
       count(DISTINCT event_date) AS days_reported,
       count(*) AS count, avg(degrees) AS mean_s194, coalesce(stddev_samp(degrees), 'NaN'::DOUBLE) AS stddev_s194
FROM complete_readings, window_sizes
WHERE window_days > 1
GROUP BY ALL
