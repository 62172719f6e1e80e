SELECT 'stock_id=' || stock_id AS folder, stock_id, count(*) AS n_rows, count(DISTINCT time_id) AS n_times,
       min(time_id) AS min_time_id, max(time_id) AS max_time_id,
       min(tick_id) AS min_tick_id, max(tick_id) AS max_tick_id
FROM book_train GROUP BY stock_id
