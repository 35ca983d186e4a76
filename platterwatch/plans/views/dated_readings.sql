-- The archive with each reading's time in epoch milliseconds and its UTC days.
SELECT *,
       s194_temperature_celsius AS degrees,
       s9_power_on_hours AS hours,
       floor(epoch_us(event_time) / 1000)::BIGINT AS event_ms,
       make_timestamp(epoch_us(event_time))::DATE AS event_date,
       make_timestamp(epoch_us(received_at))::DATE AS arrival_date
FROM disk_readings
