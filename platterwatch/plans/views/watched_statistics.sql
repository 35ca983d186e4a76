-- Temperature statistics of the watched vaults for each feed and window.
SELECT feed, origin, window_days, 'query1' || suffix AS topic, ts, vault_id,
       count(*) AS count,
       avg(degrees) AS mean_s194,
       coalesce(stddev_samp(degrees), 'NaN'::DOUBLE) AS stddev_s194
FROM feed_windows
WHERE vault_id BETWEEN 1000 AND 1020
GROUP BY ALL
