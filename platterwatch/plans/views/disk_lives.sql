-- The ages between which each disk was observed, and whether it failed at the second.
SELECT model,
       min(hours) AS entry,
       coalesce(min(hours) FILTER (failure), max(hours)) AS exit,
       count(*) FILTER (failure) > 0 AS failed
FROM dated_readings
WHERE model IS NOT NULL AND serial_number IS NOT NULL AND hours > 0
GROUP BY model, serial_number
HAVING exit <> entry
