WITH placed AS (
    SELECT *, if(time_id IS NULL OR seconds_in_bucket IS NULL, NULL, [time_id, seconds_in_bucket]) AS moment
    FROM priced_rows WHERE book = 'train'
), arrived AS (
    SELECT *, max(moment) OVER (PARTITION BY stock_id ORDER BY tick_id) AS latest FROM placed
)
SELECT stock_id, count(*) AS n_rows, count(*) - count(DISTINCT tick_id) AS n_repeats,
       count(*) FILTER (moment IS NULL) AS n_unplaced,
       count(*) FILTER (seconds_in_bucket NOT BETWEEN 0 AND 599) AS n_out_of_range,
       count(*) FILTER (
           (isfinite(bid_price1) AND isfinite(ask_price1) AND isfinite(bid_price2) AND isfinite(ask_price2)) IS NOT TRUE
           OR bid_size1 IS NULL OR ask_size1 IS NULL OR bid_size2 IS NULL OR ask_size2 IS NULL
       ) AS n_incomplete,
       count(*) FILTER (wap1 IS NULL) AS n_no_wap,
       count(*) FILTER (isfinite(bid_price1) AND isfinite(ask_price1) AND bid_price1 > ask_price1) AS n_crossed,
       count(*) FILTER (latest > moment) AS n_late
FROM arrived GROUP BY stock_id
