SELECT stock_id, time_id, vol, count(*) OVER moment AS n_stocks, avg(vol) OVER moment AS market_vol,
       median(vol) OVER moment AS market_median,
       row_number() OVER (PARTITION BY time_id ORDER BY vol DESC, stock_id)::INT AS vol_rank,
       avg(vol) OVER (PARTITION BY stock_id) AS stock_vol, vol / nullif(stock_vol, 0) AS relative_vol
FROM book_features
WINDOW moment AS (PARTITION BY time_id)
