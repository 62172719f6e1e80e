-- The features of both books.
SELECT book, stock_id, time_id,
       sqrt(coalesce(fsum(log_return1 * log_return1), 0)) AS vol,
       sqrt(coalesce(fsum(log_return2 * log_return2), 0)) AS vol2,
       stock_id || '-' || time_id AS row_id,
       count(DISTINCT tick_id) AS n_ticks
FROM tick_returns
GROUP BY book, stock_id, time_id
