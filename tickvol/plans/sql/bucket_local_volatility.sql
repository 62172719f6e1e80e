SELECT stock_id, time_id,
       sqrt(coalesce(sum(log_return1 ** 2) FILTER (NOT is_first), 0)) AS local_vol,
       sqrt(coalesce(sum(log_return2 ** 2) FILTER (NOT is_first), 0)) AS local_vol2,
       coalesce(sum(log_return1) FILTER (is_first), 0) AS boundary_return,
       coalesce(sum(log_return2) FILTER (is_first), 0) AS boundary_return2
FROM (
    SELECT *, tick_no = min(tick_no) OVER (PARTITION BY stock_id, time_id) AS is_first
    FROM tick_returns WHERE book = 'train'
)
GROUP BY stock_id, time_id
