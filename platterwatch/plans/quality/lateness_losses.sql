WITH clocked AS (
    SELECT *,
           max(event_ms) OVER (
               PARTITION BY window_days ORDER BY epoch_us(received_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) - (ts + size_ms) AS overdue_ms
    FROM windowed_readings
)
SELECT window_days, delay_hours, count(ts) AS readings,
       count(*) FILTER (overdue_ms >= delay_hours * 3600000) AS lost_readings,
       count(*) FILTER (overdue_ms >= delay_hours * 3600000 AND failure) AS lost_failures
FROM (SELECT window_days, unnest([0, 6, 24, 72]) AS delay_hours FROM window_sizes)
LEFT JOIN clocked USING (window_days)
GROUP BY ALL
