SELECT event_date, vault_id,
       min(place) FILTER (version = 'first') AS first_place,
       min(failures) FILTER (version = 'first') AS first_failures,
       min(place) FILTER (version = 'final') AS final_place,
       min(failures) FILTER (version = 'final') AS final_failures
FROM daily_top_ten
GROUP BY event_date, vault_id
HAVING first_place IS DISTINCT FROM final_place OR first_failures IS DISTINCT FROM final_failures
