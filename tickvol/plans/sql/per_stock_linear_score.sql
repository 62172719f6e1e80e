WITH own AS (SELECT problem FROM least_squares_fits WHERE n >= 10 AND squared_correlation < 0.999999),
scoped AS (
    SELECT *, if('stock ' || stock_id IN (SELECT problem FROM own), 'stock ' || stock_id, 'mse') AS problem
    FROM bucket_volatility WHERE book = 'test'
)
SELECT stock_id, time_id, if(problem = 'mse', 'pooled', 'stock') AS model_scope, w_vol, w_vol2, intercept,
       w_vol * vol + w_vol2 * vol2 + intercept AS prediction
FROM scoped LEFT JOIN least_squares_fits USING (problem)
