WITH seconds AS (
    SELECT stock_id, time_id, seconds_in_bucket, arg_max(wap1, tick_id) AS wap1
    FROM tick_wap WHERE time_id IS NOT NULL AND seconds_in_bucket IS NOT NULL AND wap1 IS NOT NULL
    GROUP BY ALL
), grid AS (
    SELECT stock_id, time_id, step_seconds, unnest(range(0, 601, step_seconds)) AS point
    FROM (SELECT DISTINCT stock_id, time_id, unnest([1, 10, 60]) AS step_seconds FROM seconds)
), priced AS (
    SELECT grid.*, wap1
    FROM grid ASOF LEFT JOIN seconds
      ON grid.stock_id = seconds.stock_id AND grid.time_id = seconds.time_id AND point >= seconds_in_bucket
), moves AS (
    SELECT *, ln(wap1) - ln(lag(wap1) OVER (PARTITION BY stock_id, time_id, step_seconds ORDER BY point)) AS r
    FROM priced
)
SELECT stock_id, time_id, step_seconds, count(wap1) AS n_points, sqrt(coalesce(sum(r * r), 0)) AS vol
FROM moves GROUP BY ALL
