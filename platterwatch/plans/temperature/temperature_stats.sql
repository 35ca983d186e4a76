SELECT window_days, ts, vault_id, count, mean_s194, stddev_s194
FROM watched_statistics
WHERE feed = 'archive' AND origin = 'epoch'
