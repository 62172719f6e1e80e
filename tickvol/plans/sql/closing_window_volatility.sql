SELECT stock_id, time_id,
       sqrt(coalesce(sum(log_return1 ** 2), 0)) AS vol,
       sqrt(coalesce(sum(log_return1 ** 2) FILTER (seconds_in_bucket >= 150), 0)) AS vol_from_150,
       sqrt(coalesce(sum(log_return1 ** 2) FILTER (seconds_in_bucket >= 300), 0)) AS vol_from_300,
       sqrt(coalesce(sum(log_return1 ** 2) FILTER (seconds_in_bucket >= 450), 0)) AS vol_from_450
FROM tick_returns
WHERE book = 'train'
GROUP BY stock_id, time_id
