WITH candidates AS (
    SELECT feature, value, target
    FROM (SELECT COLUMNS(* EXCLUDE (stock_id, time_id, weight))::DOUBLE FROM wide_training_set)
    UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (target))))
), ranked AS (
    SELECT *,
           rank() OVER (PARTITION BY feature ORDER BY value)
               + (count(*) OVER (PARTITION BY feature, value) - 1) / 2 AS x,
           rank() OVER (PARTITION BY feature ORDER BY target)
               + (count(*) OVER (PARTITION BY feature, target) - 1) / 2 AS y
    FROM candidates WHERE value IS NOT NULL
), correlated AS (
    SELECT feature, corr(value, target) AS pearson, corr(x, y) AS spearman
    FROM ranked GROUP BY feature HAVING min(value) < max(value) AND min(target) < max(target)
)
SELECT *
FROM (SELECT feature, count(value) AS n_buckets, count(*) - count(value) AS n_missing FROM candidates GROUP BY feature)
LEFT JOIN correlated USING (feature)
