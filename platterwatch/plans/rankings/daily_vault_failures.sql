SELECT ts, vault_id, failures, disks
FROM ranked_peaks
WHERE feed = 'archive' AND origin = 'epoch' AND window_days = 1
