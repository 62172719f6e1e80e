-- Every value of the numeric input tables, one per row.
SELECT table_name, column_name,
       CASE WHEN regexp_matches(column_name, 'price|target') THEN 'double'
            WHEN regexp_matches(column_name, '_id$|shares') THEN 'bigint' ELSE 'int' END AS old_type,
       if(isnan(value), NULL, value) AS value
FROM (
    SELECT 'book_train' AS table_name, *
    FROM (SELECT COLUMNS(*)::DOUBLE FROM book_train) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'book_test', *
    FROM (SELECT COLUMNS(*)::DOUBLE FROM book_test) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'trade_train', *
    FROM (SELECT COLUMNS(*)::DOUBLE FROM trade_train) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'train_targets', *
    FROM (SELECT COLUMNS(*)::DOUBLE FROM train_targets) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)
