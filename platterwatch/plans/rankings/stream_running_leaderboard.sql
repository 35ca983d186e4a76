SELECT row_number() OVER (ORDER BY failures DESC, peak_date, vault_id)::INTEGER AS place, *
FROM (
    SELECT vault_id, peak_date, failures, disks
    FROM ranked_peaks
    WHERE feed = 'archive' AND origin = 'epoch' AND window_days = 1
    QUALIFY row_number() OVER (PARTITION BY vault_id ORDER BY failures DESC, peak_date) = 1
)
QUALIFY place <= 10
