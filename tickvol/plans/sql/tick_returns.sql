-- The ticks of both books with their place in the stock's history and their returns.
SELECT *,
       row_number() OVER history AS tick_no,
       ln(wap1) - ln(lag(wap1) OVER history) AS log_return1,
       ln(wap2) - ln(lag(wap2) OVER history) AS log_return2
FROM priced_rows
WHERE time_id IS NOT NULL AND seconds_in_bucket IS NOT NULL
WINDOW history AS (PARTITION BY book, stock_id ORDER BY time_id, seconds_in_bucket, tick_id)
