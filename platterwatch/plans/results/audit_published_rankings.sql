SELECT topic,
       count(DISTINCT ts) AS windows,
       count(DISTINCT ts) FILTER (revised) AS revised_windows,
       count(*) AS rankings,
       count(*) FILTER (repeats) AS repeated_vault,
       count(*) FILTER (counts <> list_reverse_sort(counts)) AS out_of_order,
       count(*) FILTER (overlisted) AS too_many_disks
FROM (
    SELECT *, content <> min(content) OVER (PARTITION BY topic, ts) AS revised
    FROM (
        SELECT topic, ts,
               list((vault_id, failures, listed_disks, disks) ORDER BY place) AS content,
               list(failures ORDER BY place) AS counts,
               count(DISTINCT vault_id) < count(*) AS repeats,
               bool_or(listed_disks > failures) AS overlisted
        FROM ranking_entries
        GROUP BY message_id, topic, ts
    )
)
GROUP BY topic
