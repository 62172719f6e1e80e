WITH totals AS (
    SELECT 'mse' AS problem, coalesce(sum(n_targets), 0)::BIGINT AS n_labels,
           coalesce(sum(weight), 0)::BIGINT AS total_weight
    FROM stream_labelled_buckets JOIN book_features USING (stock_id, time_id)
)
SELECT n_labels, total_weight, w_vol, w_vol2, intercept FROM totals LEFT JOIN least_squares_fits USING (problem)
