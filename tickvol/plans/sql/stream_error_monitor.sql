WITH errors AS (
    SELECT run_id, stock_id, target, if(isfinite(prediction) AND target > 0, prediction - target, NULL) AS e
    FROM past_forecasts LEFT JOIN bucket_labels USING (stock_id, time_id)
)
SELECT run_id, stock_id, count(*) AS n_rows, count(e) AS n_scored,
       avg(e) AS bias, avg(abs(e)) AS mae, sqrt(avg((e / target) ** 2)) AS rmspe
FROM errors GROUP BY ALL
