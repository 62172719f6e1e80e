SELECT run_id, count(*) AS n_folds, avg(rmspe) AS mean_rmspe,
       (list(rmspe ORDER BY rmspe)[(n_folds + 1) // 2]
        + list(rmspe ORDER BY rmspe)[n_folds // 2 + 1]) / 2 AS median_rmspe,
       if(bool_and(isfinite(rmspe)), stddev_pop(rmspe) FILTER (isfinite(rmspe)), NULL) AS std_rmspe,
       list(rmspe ORDER BY fold) AS scores
FROM forecast_metrics WHERE rmspe IS NOT NULL GROUP BY run_id
