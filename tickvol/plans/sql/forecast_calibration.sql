WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY prediction, stock_id, time_id) AS i,
           count(*) OVER (PARTITION BY run_id) AS n
    FROM paired_forecasts WHERE target > 0
)
SELECT run_id, (10 * (i - 1) // n + 1)::INT AS decile, count(*) AS n_pairs,
       min(prediction) AS min_prediction, max(prediction) AS max_prediction, avg(prediction) AS mean_prediction,
       avg(target) AS mean_target, sqrt(avg(relative_error ** 2)) AS rmspe
FROM numbered GROUP BY ALL
