SELECT stock_id, time_id, count(*) AS n_ticks,
       avg(if(NOT isnan(COLUMNS('^(bid|ask)_price.')), COLUMNS('^(bid|ask)_price.'), 0)) AS 'mean_\0',
       avg(coalesce(COLUMNS('^(bid|ask)_size.'), 0)) AS 'mean_\0'
FROM book_train
WHERE time_id IS NOT NULL AND seconds_in_bucket IS NOT NULL
GROUP BY stock_id, time_id
