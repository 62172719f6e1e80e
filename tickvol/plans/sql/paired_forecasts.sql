-- The finite forecasts that have a label.
SELECT *, prediction - target AS e, (prediction - target) / nullif(target, 0) AS relative_error
FROM past_forecasts JOIN bucket_labels USING (stock_id, time_id)
WHERE isfinite(prediction)
