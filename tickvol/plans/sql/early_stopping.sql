WITH judged AS (
    SELECT *, coalesce(
        isfinite(rmspe) AND rmspe < coalesce(min(if(isfinite(rmspe), rmspe, NULL)) OVER earlier, 'inf'::DOUBLE), false
    ) AS improves
    FROM (SELECT DISTINCT * FROM round_logs)
    WINDOW earlier AS (
        PARTITION BY search_id, trial_no, split_no ORDER BY round_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
), waited AS (
    SELECT *, round_no - max(if(improves, round_no, NULL))
              OVER (PARTITION BY search_id, trial_no, split_no ORDER BY round_no) AS idle
    FROM judged
), stopped AS (
    SELECT *, min(if(idle >= 20, round_no, NULL)) OVER (PARTITION BY search_id, trial_no, split_no) AS stop_at
    FROM waited
)
SELECT search_id, trial_no, split_no, max(round_no) FILTER (improves) AS best_round,
       min(rmspe) FILTER (improves) AS best_rmspe, arg_max_null(rmse, round_no) FILTER (improves) AS rmse,
       max(round_no) AS stop_round, bool_or(stop_at IS NOT NULL) AS stopped_early
FROM stopped WHERE stop_at IS NULL OR round_no <= stop_at
GROUP BY search_id, trial_no, split_no
