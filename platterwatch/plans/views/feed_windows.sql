-- Clean readings in windows of each size, counted from the epoch and from 2023-04-01.
SELECT *, floor((event_ms - origin_ms) / size_ms)::BIGINT * size_ms + origin_ms AS ts
FROM feed_readings, window_sizes, (VALUES ('epoch', 0), ('april', 1680307200000)) AS origins (origin, origin_ms)
