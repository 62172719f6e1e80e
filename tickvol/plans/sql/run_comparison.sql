WITH errors AS (
    SELECT run_id, stock_id, time_id,
           (if(min(prediction) = max(prediction), min(prediction), avg(prediction)) - target) / target AS e
    FROM paired_forecasts WHERE target > 0 GROUP BY run_id, stock_id, time_id, target
)
SELECT a.run_id AS run_a, b.run_id AS run_b, count(*) AS n_buckets,
       sqrt(avg(a.e ** 2)) AS rmspe_a, sqrt(avg(b.e ** 2)) AS rmspe_b,
       count(*) FILTER (abs(b.e) - abs(a.e) > 1e-9) AS wins_a, count(*) FILTER (abs(a.e) - abs(b.e) > 1e-9) AS wins_b,
       if(min(a.e) < max(a.e) AND min(b.e) < max(b.e), corr(a.e, b.e), NULL) AS error_correlation
FROM errors a JOIN errors b USING (stock_id, time_id)
WHERE a.run_id < b.run_id GROUP BY a.run_id, b.run_id
