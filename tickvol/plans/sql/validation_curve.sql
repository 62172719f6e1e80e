WITH staged AS (
    SELECT stock_id, time_id, tree_no AS round_no,
           sum(output) OVER (PARTITION BY stock_id, time_id ORDER BY tree_no) AS p
    FROM tree_outputs JOIN latest_runs USING (run_id) WHERE book = 'train' AND kind = 'single' AND fold = 0
), errors AS (
    SELECT round_no, sqrt(weighted_avg((p - target) ** 2, weight)) AS rmse,
           sqrt(weighted_avg((p / target - 1) ** 2, weight)) AS rmspe
    FROM staged JOIN weighted_training_set USING (stock_id, time_id) GROUP BY round_no
)
SELECT *, row_number() OVER (ORDER BY round(rmspe, 12), round_no) = 1 AS is_best FROM errors
