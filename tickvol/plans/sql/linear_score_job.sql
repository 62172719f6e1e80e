SELECT row_id, w_vol * vol + w_vol2 * vol2 + intercept AS target
FROM bucket_volatility JOIN least_squares_fits ON problem = 'mse'
WHERE book = 'test'
