SELECT *, count(*) OVER (PARTITION BY search_id) AS n_trials
FROM (
    SELECT search_id, trial_no, median(best_rmspe) AS median_rmspe, count(*) AS n_splits
    FROM early_stopping WHERE best_rmspe IS NOT NULL GROUP BY ALL
)
QUALIFY row_number() OVER (PARTITION BY search_id ORDER BY median_rmspe, trial_no) = 1
