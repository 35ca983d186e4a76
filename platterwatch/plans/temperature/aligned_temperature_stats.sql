SELECT window_days, ts, vault_id::INTEGER AS vault_id, count, mean_s194, stddev_s194
FROM watched_statistics
WHERE feed = 'clean' AND origin = 'april' AND window_days > 1
