-- What every saved tree yields for every bucket of both books.
SELECT buckets.*, trees.*, coalesce(leaf_value, 0) AS output
FROM (SELECT * FROM bucket_volatility) buckets
JOIN (SELECT DISTINCT run_id, fold, tree_no FROM model_nodes) trees ON true
LEFT JOIN leaf_boxes boxes
  ON (trees.run_id, trees.fold, trees.tree_no) = (boxes.run_id, boxes.fold, boxes.tree_no)
 AND vol > low AND vol <= high AND vol2 > low2 AND vol2 <= high2
