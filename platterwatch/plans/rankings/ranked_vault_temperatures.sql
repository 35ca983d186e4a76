SELECT ts, place, vault_id, peak_date, failures, count, mean_s194, stddev_s194, fleet_mean_s194
FROM ranked_peaks
JOIN (
    SELECT event_date AS peak_date, vault_id, count(*) AS count, avg(degrees) AS mean_s194,
           coalesce(stddev_samp(degrees), 'NaN'::DOUBLE) AS stddev_s194
    FROM complete_readings
    GROUP BY ALL
) USING (peak_date, vault_id)
JOIN (SELECT event_date AS peak_date, avg(degrees) AS fleet_mean_s194 FROM complete_readings GROUP BY ALL)
USING (peak_date)
WHERE feed = 'archive' AND origin = 'epoch' AND window_days = 3 AND place <= 10
