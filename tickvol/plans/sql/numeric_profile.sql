SELECT table_name, column_name, n_rows, n_missing, n_infinite, n_missing + n_infinite > 0 AS has_non_finite,
       min_value, max_value, is_integral
FROM column_narrowing WHERE table_name != 'book_test'
