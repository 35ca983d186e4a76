WITH peers AS (
    SELECT *,
           count(*) OVER same_day - 1 AS n,
           sum(degrees) OVER same_day - degrees AS total,
           sum(degrees::HUGEINT * degrees) OVER same_day - degrees::HUGEINT * degrees AS squares
    FROM (SELECT DISTINCT reading_id, event_date, vault_id, serial_number, degrees FROM dated_readings)
    WHERE event_date IS NOT NULL AND vault_id IS NOT NULL AND degrees IS NOT NULL
    WINDOW same_day AS (PARTITION BY event_date, vault_id)
)
SELECT reading_id, event_date, vault_id, serial_number, degrees AS s194_temperature_celsius,
       (degrees - total / n) / sqrt((n * squares - total * total) / n / (n - 1)) AS z_score
FROM peers
WHERE n >= 5 AND n * squares > total * total
  AND (n * degrees - total) * (n * degrees - total) * (n - 1) > 9 * n * (n * squares - total * total)
