WITH winners AS (
    SELECT * FROM target_csv_load WHERE status = 'ok'
    QUALIFY row_number() OVER (PARTITION BY stock_id, time_id ORDER BY line_id DESC) = 1
)
SELECT stock_id, time_id, coalesce(winners.target, earlier.target) AS target, earlier.target AS old_target, line_id,
       CASE WHEN line_id IS NULL THEN 'kept'
            WHEN earlier.target IS NULL THEN 'inserted' ELSE 'updated' END AS change_kind
FROM bucket_labels earlier FULL JOIN winners USING (stock_id, time_id)
