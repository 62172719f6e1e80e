SELECT trade_id, t.stock_id, t.time_id, t.seconds_in_bucket, price, tick_id, wap1,
       t.seconds_in_bucket::BIGINT - q.seconds_in_bucket AS quote_age,
       CASE WHEN isfinite(price) AND price > 0 THEN price / wap1 - 1 END AS price_gap
FROM (SELECT DISTINCT * FROM trade_train) t
LEFT JOIN (SELECT DISTINCT * FROM tick_wap WHERE wap1 IS NOT NULL) q
  ON t.stock_id = q.stock_id AND t.time_id = q.time_id AND q.seconds_in_bucket <= t.seconds_in_bucket
QUALIFY row_number() OVER (PARTITION BY trade_id ORDER BY q.seconds_in_bucket DESC, tick_id DESC) = 1
