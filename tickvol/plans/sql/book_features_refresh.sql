WITH delivered AS (
    SELECT *, 2 * tick_id::HUGEINT > (SELECT min(tick_id)::HUGEINT + max(tick_id) FROM book_train) AS is_second
    FROM tick_wap WHERE time_id IS NOT NULL AND seconds_in_bucket IS NOT NULL
), first_returns AS (
    SELECT stock_id, time_id,
           ln(wap1) - ln(lag(wap1) OVER history) AS r1, ln(wap2) - ln(lag(wap2) OVER history) AS r2
    FROM delivered WHERE NOT is_second
    WINDOW history AS (PARTITION BY stock_id ORDER BY time_id, seconds_in_bucket, tick_id)
), first_features AS (
    SELECT stock_id, time_id, sqrt(coalesce(sum(r1 * r1), 0)) AS old_vol, sqrt(coalesce(sum(r2 * r2), 0)) AS old_vol2
    FROM first_returns GROUP BY ALL
), arrivals AS (
    SELECT stock_id, time_id, count(*) FILTER (is_second) AS new_ticks FROM delivered GROUP BY ALL
)
SELECT stock_id, time_id, vol, vol2, old_vol, old_vol2, new_ticks
FROM book_features JOIN arrivals USING (stock_id, time_id) LEFT JOIN first_features USING (stock_id, time_id)
