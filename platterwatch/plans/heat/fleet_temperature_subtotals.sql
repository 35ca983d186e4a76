SELECT ts, ['vault_model', 'vault', 'model', 'fleet'][grouping(vault_id, model) + 1] AS grain,
       vault_id, model,
       count(*) AS count, avg(degrees) AS mean_s194, coalesce(stddev_samp(degrees), 'NaN'::DOUBLE) AS stddev_s194,
       median(degrees)::DOUBLE AS median_s194
FROM (SELECT *, floor(event_ms / 259200000)::BIGINT * 259200000 AS ts FROM complete_readings)
GROUP BY ts, CUBE (vault_id, model)
