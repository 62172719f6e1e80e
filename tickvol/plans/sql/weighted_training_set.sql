SELECT stock_id, time_id, vol, vol2,
       if(min(target) = max(target), min(target), favg(target)) AS target, count(*) AS weight
FROM training_set WHERE isfinite(target) AND target > 0 GROUP BY ALL
