SELECT stock_id, time_id, base.vol, vol2, local_vol, vol_from_300, trade_vol, total_shares,
       mean_spread, mean_depth, mean_imbalance, market_vol, target, weight
FROM weighted_training_set base
JOIN bucket_local_volatility USING (stock_id, time_id)
JOIN closing_window_volatility USING (stock_id, time_id)
JOIN market_volatility USING (stock_id, time_id)
LEFT JOIN trade_features USING (stock_id, time_id)
LEFT JOIN liquidity_features USING (stock_id, time_id)
