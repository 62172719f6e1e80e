WITH quotes AS (
    SELECT stock_id, time_id,
           (ask_price1 - bid_price1) / ((ask_price1 + bid_price1) / 2) AS spread,
           bid_size1::BIGINT + ask_size1 AS depth,
           (bid_size1::BIGINT - ask_size1) / (bid_size1::BIGINT + ask_size1) AS imbalance,
           lead(seconds_in_bucket, 1, 600) OVER bucket - seconds_in_bucket AS duration
    FROM (SELECT DISTINCT * FROM book_train)
    WHERE time_id IS NOT NULL AND seconds_in_bucket BETWEEN 0 AND 599 AND bid_size1 > 0 AND ask_size1 > 0
      AND isfinite(bid_price1) AND isfinite(ask_price1) AND 0 < bid_price1 AND bid_price1 <= ask_price1
    WINDOW bucket AS (PARTITION BY stock_id, time_id ORDER BY seconds_in_bucket, tick_id)
)
SELECT stock_id, time_id, count(*) AS n_quotes, avg(spread) AS mean_spread, avg(depth) AS mean_depth,
       avg(imbalance) AS mean_imbalance, max(spread) AS max_spread,
       sum(spread * duration) / sum(duration) AS timed_spread
FROM quotes GROUP BY ALL
