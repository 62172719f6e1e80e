SELECT stock_id, time_id, vol, vol2, row_id, target FROM book_features JOIN labelled_trades USING (stock_id, time_id)
