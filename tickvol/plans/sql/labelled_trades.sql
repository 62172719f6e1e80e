SELECT trade_train.*, target FROM trade_train JOIN train_targets USING (stock_id, time_id)
