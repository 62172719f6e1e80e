SELECT tick_id, stock_id, time_id, seconds_in_bucket, log_return1, log_return2 FROM tick_returns WHERE book = 'train'
