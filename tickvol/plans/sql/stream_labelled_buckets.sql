SELECT stock_id, time_id, n_trades, n_targets, target, n_trades * n_targets AS weight
FROM (SELECT stock_id, time_id, count(*) AS n_trades FROM trade_train GROUP BY ALL)
JOIN (
    SELECT stock_id, time_id, count(*) AS n_targets, if(min(target) = max(target), min(target), avg(target)) AS target
    FROM train_targets WHERE isfinite(target) AND target > 0 GROUP BY ALL
) USING (stock_id, time_id)
