WITH copied AS (
    SELECT column_name, old_type, new_type, sentinel, value IS NULL AND sentinel IS NOT NULL AS is_filled,
           if(new_type = 'float',
              try_cast(coalesce(value, sentinel) AS FLOAT)::DOUBLE, coalesce(value, sentinel)) AS kept
    FROM column_values JOIN column_narrowing USING (table_name, column_name, old_type)
    WHERE table_name = 'book_train'
)
SELECT column_name, old_type, new_type, count(*) FILTER (is_filled) AS n_filled, sentinel, count(*) AS n_rows,
       min(kept) FILTER (isfinite(kept)) AS min_value, max(kept) FILTER (isfinite(kept)) AS max_value,
       avg(kept) FILTER (isfinite(kept)) AS mean_value
FROM copied GROUP BY ALL
