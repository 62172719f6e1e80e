SELECT stock_id, time_id, vol, vol2, row_id, n_ticks FROM bucket_volatility WHERE book = 'train'
