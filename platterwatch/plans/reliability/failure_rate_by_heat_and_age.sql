SELECT (floor(peak / 5) * 5)::INTEGER AS temperature_band, floor(age / 8760)::INTEGER AS age_years,
       count(*) AS disk_days, count(*) FILTER (failed) AS failures,
       36500 * count(*) FILTER (failed) / count(*) AS annual_rate_percent
FROM (
    SELECT max(degrees) AS peak, max(hours) AS age, bool_or(failure) AS failed
    FROM dated_readings
    WHERE serial_number IS NOT NULL AND event_time IS NOT NULL AND degrees IS NOT NULL AND hours IS NOT NULL
    GROUP BY serial_number, event_date
)
GROUP BY ALL
