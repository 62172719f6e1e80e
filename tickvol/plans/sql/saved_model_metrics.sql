WITH predictions AS (
    SELECT run_id, fold, stock_id, time_id, count(*) AS n_trees, sum(output) AS p
    FROM tree_outputs WHERE book = 'train' GROUP BY ALL
), errors AS (
    SELECT run_id, fold, n_trees,
           weighted_avg(abs(p - target), weight) AS mae,
           weighted_avg((p - target) ** 2, weight) AS mse,
           if(min(target) < max(target),
              1 - mse / (weighted_avg(target ** 2, weight) - weighted_avg(target, weight) ** 2), NULL) AS r2,
           sqrt(weighted_avg((p / target - 1) ** 2, weight)) AS rmspe
    FROM predictions JOIN weighted_training_set USING (stock_id, time_id) GROUP BY run_id, fold, n_trees
)
SELECT *, row_number() OVER (ORDER BY rmspe, run_id, fold)::INT AS rank_no FROM errors
