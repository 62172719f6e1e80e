-- Per kind, the latest run that left a model.
SELECT kind, run_id
FROM model_runs
WHERE run_id IN (SELECT run_id FROM model_nodes WHERE fold = 0 OR kind != 'single')
QUALIFY row_number() OVER (PARTITION BY kind ORDER BY started_at DESC, run_id DESC) = 1
