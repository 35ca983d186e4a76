SELECT vault_id, count(*) AS disk_days, count(*) FILTER (failed) AS failures, sum(rate) AS expected_failures,
       count(*) FILTER (failed) / nullif(sum(rate), 0) AS failure_ratio
FROM (
    SELECT *, avg(failed::INTEGER) OVER (PARTITION BY model) AS rate
    FROM (
        SELECT vault_id, model, serial_number, event_date, count(*) FILTER (failure) > 0 AS failed
        FROM dated_readings
        WHERE vault_id IS NOT NULL AND model IS NOT NULL AND serial_number IS NOT NULL AND event_time IS NOT NULL
        GROUP BY ALL
    )
)
GROUP BY vault_id
