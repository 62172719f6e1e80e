WITH shares AS (
    SELECT *,
           count(*) FILTER (book = 'train') OVER so_far
               / nullif(count(*) FILTER (book = 'train') OVER whole, 0) AS in_train,
           count(*) FILTER (book = 'test') OVER so_far
               / nullif(count(*) FILTER (book = 'test') OVER whole, 0) AS in_test
    FROM bucket_volatility UNPIVOT (value FOR feature IN (vol, vol2))
    WINDOW whole AS (PARTITION BY stock_id, feature), so_far AS (PARTITION BY stock_id, feature ORDER BY value)
)
SELECT stock_id, feature, count(*) FILTER (book = 'train') AS n_train, count(*) FILTER (book = 'test') AS n_test,
       avg(value) FILTER (book = 'train') AS mean_train, avg(value) FILTER (book = 'test') AS mean_test,
       max(abs(in_train - in_test)) AS ks_distance
FROM shares GROUP BY ALL
