-- One label per bucket: the mean of its finite targets.
SELECT stock_id, time_id, if(min(target) = max(target), min(target), avg(target)) AS target
FROM train_targets
WHERE stock_id IS NOT NULL AND time_id IS NOT NULL AND isfinite(target)
GROUP BY stock_id, time_id
