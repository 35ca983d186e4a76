SELECT window_days, ts, place, vault_id, failures
FROM ranked_peaks JOIN window_sizes USING (window_days)
WHERE feed = 'archive' AND origin = 'epoch' AND place <= 10
  AND ts + size_ms <= (SELECT max(event_ms) FROM complete_readings)
