-- Every archive row with a time, once per window size, with the start of its window.
SELECT *, floor(event_ms / size_ms)::BIGINT * size_ms AS ts
FROM dated_readings, window_sizes
WHERE event_time IS NOT NULL
