-- The three window sizes, in days and milliseconds, with the ending of their topics.
SELECT window_days, window_days * 86400000::BIGINT AS size_ms, suffix
FROM (VALUES (1, '_day'), (3, '_3days'), (23, '_alldays')) AS sizes (window_days, suffix)
