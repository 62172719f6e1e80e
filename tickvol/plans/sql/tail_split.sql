SELECT row_number() OVER (ORDER BY stock_id, time_id, target) AS row_no, stock_id, time_id, vol, vol2, target,
       row_no > 7 * count(*) OVER () // 10 AS is_validation
FROM training_set WHERE isfinite(target)
