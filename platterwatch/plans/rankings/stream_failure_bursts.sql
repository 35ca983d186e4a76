WITH failed AS (
    SELECT vault_id, event_time, serial_number, count(*) AS reports,
           epoch_us(event_time) - lag(epoch_us(event_time)) OVER (PARTITION BY vault_id ORDER BY event_time) AS gap_us
    FROM disk_readings
    WHERE failure AND event_time IS NOT NULL AND vault_id IS NOT NULL AND serial_number IS NOT NULL
    GROUP BY vault_id, event_time, serial_number
),
numbered AS (
    SELECT *, count(*) FILTER (gap_us > 86400000000) OVER (PARTITION BY vault_id ORDER BY event_time) AS burst
    FROM failed
)
SELECT vault_id, min(event_time) AS first_time, max(event_time) AS last_time,
       sum(reports)::BIGINT AS failures, count(DISTINCT serial_number) AS failed_disks
FROM numbered
GROUP BY vault_id, burst
HAVING failed_disks >= 2
