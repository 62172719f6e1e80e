SELECT a.stock_id AS stock_a, b.stock_id AS stock_b, count(*) AS n_times,
       if(n_times >= 3 AND min(a.target) < max(a.target) AND min(b.target) < max(b.target),
          corr(a.target, b.target), NULL) AS correlation
FROM bucket_labels a JOIN bucket_labels b USING (time_id)
WHERE a.stock_id < b.stock_id GROUP BY a.stock_id, b.stock_id
