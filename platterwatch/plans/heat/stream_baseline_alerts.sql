SELECT message_id, event_ms AS timestamp, serial_number, model, vault_id::INTEGER AS vault_id,
       degrees AS s194_temperature_celsius, limit_s194
FROM cleaned_readings
JOIN (
    SELECT vault_id, model, list(degrees ORDER BY degrees)[(count(*) * 99 + 99) // 100] AS limit_s194
    FROM dated_readings
    WHERE degrees IS NOT NULL
    GROUP BY vault_id, model
    HAVING count(*) >= 30
) USING (vault_id, model)
WHERE degrees > limit_s194
