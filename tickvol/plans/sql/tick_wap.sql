SELECT tick_id, stock_id, time_id, seconds_in_bucket, wap1, wap2 FROM priced_rows WHERE book = 'train'
