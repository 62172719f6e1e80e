WITH sentinels AS (
    SELECT min(time_id) - 1 AS time_id, min(seconds_in_bucket)::BIGINT - 1 AS seconds_in_bucket,
           min(price) FILTER (isfinite(price)) - 1 AS price, min(shares) - 1 AS shares,
           min(order_count)::BIGINT - 1 AS order_count
    FROM trade_train
), trades AS (
    SELECT *, (SELECT sentinels FROM sentinels) AS s FROM trade_train
)
SELECT trade_id, stock_id,
       coalesce(time_id, s.time_id) AS time_id,
       coalesce(seconds_in_bucket, s.seconds_in_bucket) AS seconds_in_bucket,
       coalesce(if(isnan(price), NULL, price), s.price, price) AS price,
       coalesce(shares, s.shares) AS shares,
       coalesce(order_count, s.order_count) AS order_count,
       concat_ws(',',
           if(time_id IS NULL AND s.time_id IS NOT NULL, 'time_id', NULL),
           if(seconds_in_bucket IS NULL AND s.seconds_in_bucket IS NOT NULL, 'seconds_in_bucket', NULL),
           if((price IS NULL OR isnan(price)) AND s.price IS NOT NULL, 'price', NULL),
           if(shares IS NULL AND s.shares IS NOT NULL, 'shares', NULL),
           if(order_count IS NULL AND s.order_count IS NOT NULL, 'order_count', NULL)
       ) AS filled_columns
FROM trades
