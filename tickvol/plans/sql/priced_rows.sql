-- The rows of both books with their weighted average prices.
SELECT * EXCLUDE (raw1, raw2),
       CASE WHEN isfinite(raw1) AND raw1 > 0 THEN raw1 END AS wap1,
       CASE WHEN isfinite(raw2) AND raw2 > 0 THEN raw2 END AS wap2
FROM (
    SELECT *,
           (bid_price1 * ask_size1 + ask_price1 * bid_size1) / nullif(bid_size1::DOUBLE + ask_size1, 0) AS raw1,
           (bid_price2 * ask_size2 + ask_price2 * bid_size2) / nullif(bid_size2::DOUBLE + ask_size2, 0) AS raw2
    FROM (SELECT 'train' AS book, * FROM book_train UNION ALL SELECT 'test', * FROM book_test)
)
