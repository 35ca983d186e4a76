-- Archive rows that have all six fields of a clean reading.
SELECT *
FROM dated_readings
WHERE event_time IS NOT NULL AND serial_number IS NOT NULL AND model IS NOT NULL
  AND failure IS NOT NULL AND vault_id IS NOT NULL AND degrees IS NOT NULL
