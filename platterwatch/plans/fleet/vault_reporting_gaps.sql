WITH daily AS (
    SELECT vault_id, event_date, count(DISTINCT serial_number) AS seen
    FROM dated_readings
    WHERE event_time IS NOT NULL AND vault_id IS NOT NULL AND serial_number IS NOT NULL
    GROUP BY ALL
),
vaults AS (
    SELECT vault_id, min(event_date) AS first_day, max(event_date) AS last_day, median(seen)::DOUBLE AS usual_disks
    FROM daily
    GROUP BY ALL
)
SELECT vault_id, event_date, coalesce(seen, 0) AS disks, usual_disks
FROM vaults
JOIN (SELECT DISTINCT event_date FROM daily) ON event_date BETWEEN first_day AND last_day
LEFT JOIN daily USING (vault_id, event_date)
WHERE coalesce(seen, 0) < usual_disks / 2
