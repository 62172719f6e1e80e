-- Each column's profile, and the type and sentinel that narrowing gives it.
WITH profiles AS (
    SELECT table_name, column_name, old_type, count(*) AS n_rows,
           count(*) - count(value) AS n_missing, count(*) FILTER (isinf(value)) AS n_infinite,
           min(value) FILTER (isfinite(value)) AS min_value, max(value) FILTER (isfinite(value)) AS max_value,
           coalesce(bool_and(isfinite(value) AND value = floor(value)), false) AS is_integral
    FROM column_values GROUP BY ALL
), typed AS (
    SELECT *, min_value - sign(n_missing) AS lowest, CASE
        WHEN NOT is_integral THEN if(greatest(abs(lowest), abs(max_value)) <= 3.4028234663852886e38, 'float', NULL)
        WHEN lowest >= -(2 ** 7) AND max_value < 2 ** 7 THEN 'tinyint'
        WHEN lowest >= -(2 ** 15) AND max_value < 2 ** 15 THEN 'smallint'
        WHEN lowest >= -(2 ** 31) AND max_value < 2 ** 31 THEN 'int'
        WHEN lowest >= -(2 ** 63) AND max_value < 2 ** 63 THEN 'bigint' END AS fitting_type
    FROM profiles
)
SELECT *, coalesce(fitting_type, old_type) AS new_type,
       if(fitting_type IS NOT NULL AND n_missing > 0, lowest, NULL) AS sentinel
FROM typed
