WITH RECURSIVE disks AS (
    SELECT count(*) FILTER (failure) > 0 AS failed,
           [max(s5_reallocated_sectors), max(s187_uncorrectable_errors), max(s188_command_timeouts),
            max(s197_pending_sectors), max(s198_offline_sectors)] AS counters
    FROM disk_readings
    WHERE serial_number IS NOT NULL
    GROUP BY serial_number
),
shown AS (
    SELECT failed, counters, NULL::VARCHAR AS signs, 0 AS last_position FROM disks
    UNION ALL
    SELECT failed, counters, concat_ws('+', signs, sign), position
    FROM shown
    JOIN (VALUES (1, 's5'), (2, 's187'), (3, 's188'), (4, 's197'), (5, 's198')) AS names (position, sign)
      ON position > last_position AND counters[position] > 0
)
SELECT signs, count(*) AS disks, count(*) FILTER (failed) AS failed_disks,
       avg(failed::INTEGER) / (SELECT nullif(avg(failed::INTEGER), 0) FROM disks) AS lift
FROM shown
WHERE signs IS NOT NULL
GROUP BY signs
