WITH trimmed AS (
    SELECT line_id, file_name,
           [trim(field, ' ' || chr(9) || chr(13))
            FOR field IN string_split(if(starts_with(line_text, chr(65279)), line_text[2:], line_text), ',')] AS fields
    FROM target_lines
), unquoted AS (
    SELECT line_id, file_name,
           [if(length(field) >= 2 AND field[1] = '"' AND field[-1] = '"', field[2:-2], field) FOR field IN fields] AS f
    FROM trimmed
), judged AS (
    SELECT *, CASE
        WHEN f IS NULL OR f = [''] THEN 'blank'
        WHEN f = ['stock_id', 'time_id', 'target'] THEN 'header'
        WHEN len(f) != 3 THEN 'bad_shape'
        WHEN NOT (regexp_full_match(f[1], '[0-9]{1,18}') AND regexp_full_match(f[2], '[0-9]{1,18}')) THEN 'bad_key'
        WHEN regexp_full_match(f[3], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
             AND isfinite(try_cast(f[3] AS DOUBLE)) THEN 'ok'
        ELSE 'bad_target' END AS status
    FROM unquoted
)
SELECT line_id, file_name, status,
       if(status = 'ok', try_cast(f[1] AS BIGINT), NULL) AS stock_id,
       if(status = 'ok', try_cast(f[2] AS BIGINT), NULL) AS time_id,
       if(status = 'ok', try_cast(f[3] AS DOUBLE), NULL) AS target
FROM judged
