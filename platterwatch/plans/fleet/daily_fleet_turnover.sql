WITH used AS (FROM dated_readings WHERE serial_number IS NOT NULL AND event_time IS NOT NULL),
days AS (SELECT event_date, count(DISTINCT serial_number) AS reporting FROM used GROUP BY ALL),
disks AS (
    SELECT min(event_date) AS first_day, max(event_date) AS last_day, count(*) FILTER (failure) > 0 AS failed,
           nullif(max(event_date), (SELECT max(event_date) FROM days)) AS left_on
    FROM used
    GROUP BY serial_number
)
SELECT event_date, reporting, count(*) AS in_service, count(*) FILTER (first_day = event_date) AS added,
       count(*) FILTER (left_on = event_date AND failed) AS left_failed,
       count(*) FILTER (left_on = event_date AND NOT failed) AS left_silent
FROM days JOIN disks ON event_date BETWEEN first_day AND last_day
GROUP BY ALL
