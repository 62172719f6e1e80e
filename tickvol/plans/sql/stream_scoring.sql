SELECT row_id, vol, vol2, sum(output) AS target
FROM tree_outputs JOIN latest_runs USING (run_id)
WHERE book = 'test' AND kind = 'single' AND fold = 0
GROUP BY ALL
