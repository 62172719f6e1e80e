WITH everything AS (
    SELECT stock_id, time_id, seconds_in_bucket FROM book_train
    UNION ALL BY NAME SELECT stock_id, time_id, trade_id FROM trade_train
    UNION ALL BY NAME SELECT stock_id, time_id, target, true AS is_label FROM train_targets
), counts AS (
    SELECT stock_id, time_id, count(seconds_in_bucket) AS n_ticks, count(trade_id) AS n_trades,
           count(is_label) AS n_targets, count(DISTINCT target) FILTER (isfinite(target)) AS n_target_values
    FROM everything WHERE stock_id IS NOT NULL AND time_id IS NOT NULL GROUP BY ALL
)
SELECT *, if(n_ticks > 0, n_trades * n_targets, 0) AS n_training_rows,
       CASE WHEN n_ticks = 0 THEN 'no_book' WHEN n_trades = 0 THEN 'no_trades' WHEN n_target_values = 0 THEN 'no_target'
            WHEN n_target_values > 1 THEN 'conflict' ELSE 'ok' END AS status
FROM counts
