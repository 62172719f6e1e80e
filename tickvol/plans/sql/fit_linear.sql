WITH totals AS (
    SELECT 'mse' AS objective, count(*) AS n_buckets, sum(weight)::BIGINT AS total_weight,
           if(min(target) < max(target),
              weighted_avg(target ** 2, weight) - weighted_avg(target, weight) ** 2, NULL) AS spread
    FROM weighted_training_set
)
SELECT n_buckets, total_weight, w_vol, w_vol2, intercept, mse, 1 - mse / spread AS r2, rmspe
FROM totals JOIN fit_linear_rmspe USING (objective)
