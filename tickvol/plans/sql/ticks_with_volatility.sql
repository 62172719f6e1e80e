SELECT tick_id, stock_id, time_id, seconds_in_bucket,
       if(NOT isnan(COLUMNS('^(bid|ask)_price')), COLUMNS('^(bid|ask)_price'), 0),
       coalesce(COLUMNS('^(bid|ask)_size'), 0),
       coalesce(COLUMNS('^(wap|log_return)'), 0),
       vol, vol2
FROM tick_returns JOIN book_features USING (stock_id, time_id)
WHERE book = 'train'
