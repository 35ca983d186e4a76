SELECT window_days, ts, place, vault_id::INTEGER AS vault_id, failures, disks
FROM ranked_peaks
WHERE feed = 'clean' AND origin = 'april' AND window_days > 1 AND place <= 10
