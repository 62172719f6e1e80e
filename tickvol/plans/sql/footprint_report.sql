WITH widths(type_name, width) AS (
    VALUES ('tinyint', 1), ('smallint', 2), ('int', 4), ('float', 4), ('bigint', 8), ('double', 8)
)
SELECT table_name, n_rows,
       n_rows * sum(wide.width) / 1048576 AS mb_before,
       n_rows * sum(narrow.width) / 1048576 AS mb_after,
       100 * sum(narrow.width) / sum(wide.width) AS percent_of_initial
FROM column_narrowing JOIN widths wide ON wide.type_name = old_type JOIN widths narrow ON narrow.type_name = new_type
GROUP BY table_name, n_rows
