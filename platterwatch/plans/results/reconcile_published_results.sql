WITH readable AS (
    SELECT *, (tree ->> 0)::BIGINT AS ts, CASE WHEN topic[6] = '1' THEN (tree ->> 1)::INTEGER END AS vault_id
    FROM (SELECT *, CASE WHEN json_valid(payload) THEN json(payload) END AS tree FROM published_results)
    WHERE regexp_full_match(topic, 'query[12]_(day|3days|alldays)') AND CASE topic[6]
        WHEN '1' THEN regexp_full_match(tree, '\[(-?\d+,){2}[1-9]\d*,[-+.eE\d]+,([-+.eE\d]+|NaN)\]')
        ELSE regexp_full_match(
            regexp_replace(tree, '"([^"\\]|\\.)*"', 'S', 'g'),
            '\[-?\d+,\[(\[-?\d+,-?\d+,\[(\[S,S\],?)*\]\],?){1,10}\]\]')
    END),
winners AS MATERIALIZED (
    SELECT * FROM readable
    QUALIFY row_number() OVER (
        PARTITION BY run_id, topic, ts, vault_id ORDER BY received_at DESC, message_id DESC) = 1),
sided AS MATERIALIZED (
    SELECT 'published' AS side, run_id, topic, ts, vault_id, ts AS day, tree FROM winners WHERE topic[7:] <> '_day'
    UNION ALL
    SELECT 'merged', run_id, topic[:6] || suffix, ts - (ts % size + size) % size, vault_id, ts, tree
    FROM winners, (VALUES ('_3days', 259200000::BIGINT), ('_alldays', 1987200000)) sizes (suffix, size)
    WHERE topic[7:] = '_day'),
figures AS (
    SELECT *, sum(n * mean) OVER result / sum(n) OVER result AS pooled
    FROM (
        SELECT *, (tree ->> 2)::BIGINT AS n, (tree ->> 3)::DOUBLE AS mean, (tree ->> 4)::DOUBLE AS deviation
        FROM sided WHERE topic[6] = '1')
    WINDOW result AS (PARTITION BY side, run_id, topic, ts, vault_id)),
entries AS (
    SELECT side, run_id, topic, ts, day, position, (entry ->> 0)::INTEGER AS vault, (entry ->> 1)::BIGINT AS failures,
           list_sort(list_distinct(json_extract(entry, '$[2][*]')::VARCHAR[])) AS disks
    FROM (
        SELECT *, unnest(json_extract(tree, '$[1][*]')) AS entry,
               generate_subscripts(json_extract(tree, '$[1][*]'), 1) AS position
        FROM sided WHERE topic[6] = '2')
    QUALIFY side = 'published'
        OR row_number() OVER (PARTITION BY side, run_id, topic, ts, vault ORDER BY failures DESC, day, position) = 1),
summaries AS (
    SELECT side, run_id, topic, ts, vault_id, sum(n)::BIGINT AS total, max(pooled) AS mean,
           CASE WHEN side = 'published' THEN max(deviation) WHEN sum(n) = 1 THEN 'NaN'::DOUBLE ELSE sqrt(
               sum(if(n > 1, (n - 1) * deviation ** 2, 0) + n * (mean - pooled) ** 2) / (sum(n) - 1)) END AS deviation,
           '' AS listing
    FROM figures GROUP BY side, run_id, topic, ts, vault_id
    UNION ALL
    SELECT side, run_id, topic, ts, NULL, sum(failures)::BIGINT, 0, 0,
           string_agg(concat_ws(' ', vault, failures, disks::VARCHAR) ORDER BY place)
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY side, run_id, topic, ts ORDER BY if(side = 'merged', failures, 0) DESC, day, position) AS place
        FROM entries)
    WHERE place <= 10 GROUP BY side, run_id, topic, ts)
SELECT run_id, topic, ts, vault_id,
       max(total) FILTER (side = 'published') AS published_total, max(total) FILTER (side = 'merged') AS merged_total,
       CASE
           WHEN published_total IS NULL THEN 'unpublished'
           WHEN merged_total IS NULL THEN 'no_days'
           WHEN published_total = merged_total AND min(listing) = max(listing) AND max(mean) - min(mean) <= 1e-6
               AND (min(deviation) = max(deviation) OR max(deviation) - min(deviation) <= 1e-6) THEN 'equal'
           ELSE 'different'
       END AS status
FROM summaries GROUP BY run_id, topic, ts, vault_id
