WITH ticks AS (
    SELECT * FROM tick_wap WHERE time_id IS NOT NULL AND seconds_in_bucket IS NOT NULL
), accepted AS (
    SELECT * FROM ticks QUALIFY time_id = max(time_id) OVER (PARTITION BY stock_id ORDER BY tick_id)
), moves AS (
    SELECT *, ln(wap1) - ln(lag(wap1) OVER history) AS r1, ln(wap2) - ln(lag(wap2) OVER history) AS r2
    FROM accepted WINDOW history AS (PARTITION BY stock_id ORDER BY time_id, seconds_in_bucket, tick_id)
), closings AS (
    SELECT stock_id, time_id, min(min(tick_id)) OVER later AS closed_by
    FROM ticks GROUP BY stock_id, time_id
    WINDOW later AS (PARTITION BY stock_id ORDER BY time_id ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
)
SELECT stock_id, time_id, sqrt(coalesce(sum(r1 * r1), 0)) AS vol, sqrt(coalesce(sum(r2 * r2), 0)) AS vol2,
       count(DISTINCT tick_id) AS n_ticks, closed_by
FROM moves JOIN closings USING (stock_id, time_id)
WHERE closed_by IS NOT NULL GROUP BY ALL
