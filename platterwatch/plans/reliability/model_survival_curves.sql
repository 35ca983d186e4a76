SELECT *, product(1 - failures / at_risk) OVER (PARTITION BY model ORDER BY hours) AS survival
FROM (
    SELECT model, hours, count(*) AS at_risk, count(*) FILTER (failed AND exit = hours) AS failures
    FROM (SELECT DISTINCT model, exit AS hours FROM disk_lives WHERE failed) JOIN disk_lives USING (model)
    WHERE entry < hours AND exit >= hours
    GROUP BY model, hours
)
