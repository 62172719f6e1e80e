WITH moves AS (
    SELECT *, ln(wap1) - ln(lag(wap1) OVER bucket) AS r,
           ln(lag(wap1) OVER bucket) - ln(lag(wap1, 2) OVER bucket) AS r_before
    FROM (SELECT DISTINCT * FROM tick_wap)
    WHERE time_id IS NOT NULL AND seconds_in_bucket IS NOT NULL AND wap1 IS NOT NULL
    WINDOW bucket AS (PARTITION BY stock_id, time_id ORDER BY seconds_in_bucket, tick_id)
), parts AS (
    SELECT stock_id, time_id, count(r) AS n_returns,
           sqrt(coalesce(sum(r * r) FILTER (r > 0), 0)) AS up_vol,
           sqrt(coalesce(sum(r * r) FILTER (r < 0), 0)) AS down_vol,
           max(abs(r)) AS max_abs_return,
           sqrt(pi() / 2 * sum(abs(r * r_before))) AS bipower_vol
    FROM moves GROUP BY ALL
)
SELECT *, greatest(sqrt(up_vol ** 2 + down_vol ** 2) - bipower_vol, 0) AS jump_vol FROM parts WHERE n_returns >= 2
