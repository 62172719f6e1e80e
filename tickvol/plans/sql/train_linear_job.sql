WITH scored AS (
    SELECT *, w_vol * vol + w_vol2 * vol2 + intercept - target AS e
    FROM tail_split JOIN least_squares_fits ON problem = 'head'
)
SELECT if(is_validation, 'validation', 'train') AS side, count(*) AS n_rows, w_vol, w_vol2, intercept,
       avg(e * e) AS mse, avg(abs(e)) AS mae, 100 * avg(abs(e) / greatest(abs(target), 1e-7)) AS mape,
       1 - sum(e * e) / (count(*) * var_pop(target) + 1e-7) AS r2
FROM scored GROUP BY ALL
