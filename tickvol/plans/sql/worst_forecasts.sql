SELECT run_id,
       row_number() OVER (
           PARTITION BY run_id ORDER BY abs(relative_error) DESC, stock_id, time_id, prediction
       )::INT AS rank_no,
       stock_id, time_id, prediction, target, relative_error,
       relative_error ** 2 / nullif(sum(relative_error ** 2) OVER (PARTITION BY run_id), 0) AS error_share
FROM paired_forecasts WHERE target > 0
QUALIFY rank_no <= 100
