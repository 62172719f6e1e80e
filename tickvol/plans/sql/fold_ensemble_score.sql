SELECT row_id, count(*) AS n_models, avg(p) AS target, min(p) AS min_prediction, max(p) AS max_prediction
FROM (
    SELECT row_id, fold, sum(output) AS p
    FROM tree_outputs JOIN latest_runs USING (run_id) WHERE book = 'test' AND kind = 'kfold' GROUP BY ALL
)
GROUP BY row_id
