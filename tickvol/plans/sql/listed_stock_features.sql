SELECT list_name, features.*
FROM (SELECT list_name, string_split(folder_path, '=')[-1] AS tail FROM book_listing WHERE contains(folder_path, '='))
JOIN book_features features ON stock_id = try_cast(tail AS BIGINT)
WHERE regexp_full_match(tail, '[0-9]{1,18}')
