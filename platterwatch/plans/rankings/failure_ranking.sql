SELECT window_days, ts, place, vault_id, failures, disks
FROM ranked_peaks
WHERE feed = 'archive' AND origin = 'epoch' AND place <= 10
