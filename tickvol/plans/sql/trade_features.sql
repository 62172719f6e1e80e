WITH valid AS (
    SELECT *, ln(price) - ln(lag(price) OVER (PARTITION BY stock_id, time_id ORDER BY seconds_in_bucket, trade_id)) AS r
    FROM (SELECT DISTINCT * FROM trade_train)
    WHERE time_id IS NOT NULL AND seconds_in_bucket IS NOT NULL AND isfinite(price) AND price > 0 AND shares > 0
)
SELECT stock_id, time_id, count(*) AS n_trades, try_cast(sum(shares) AS BIGINT) AS total_shares,
       sum(coalesce(order_count, 0))::BIGINT AS total_orders, sum(price * shares) / sum(shares) AS vwap,
       sqrt(coalesce(sum(r * r), 0)) AS trade_vol
FROM valid GROUP BY ALL
