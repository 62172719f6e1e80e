WITH stocks AS (
    SELECT stock_id, avg(vol) FILTER (book = 'train') AS usual
    FROM bucket_volatility GROUP BY stock_id HAVING count(DISTINCT book) = 2
), vectors AS (
    SELECT book, time_id, stock_id, coalesce(vol, usual) AS value
    FROM (SELECT DISTINCT book, time_id FROM bucket_volatility) JOIN stocks ON true
    LEFT JOIN bucket_volatility USING (book, time_id, stock_id)
), distances AS (
    SELECT a.time_id AS test_time_id, b.time_id AS train_time_id,
           sqrt(sum((a.value - b.value) ** 2 ORDER BY stock_id)) AS distance
    FROM vectors a JOIN vectors b USING (stock_id) WHERE a.book = 'test' AND b.book = 'train' GROUP BY ALL
)
SELECT test_time_id, row_number() OVER (PARTITION BY test_time_id ORDER BY distance, train_time_id)::INT AS rank_no,
       train_time_id, distance
FROM distances QUALIFY rank_no <= 5
