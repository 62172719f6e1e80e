SELECT stock_id, time_id, vol, vol2, target, count(*) AS weight
FROM book_features JOIN trade_train USING (stock_id, time_id) JOIN target_upsert USING (stock_id, time_id)
WHERE isfinite(target) AND target > 0
GROUP BY ALL
