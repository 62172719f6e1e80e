WITH both_ways AS (SELECT *, unnest(['mse', 'rmspe']) AS problem FROM weighted_training_set)
SELECT problem AS objective, w_vol, w_vol2, intercept,
       weighted_avg((w_vol * vol + w_vol2 * vol2 + intercept - target) ** 2, weight) AS mse,
       sqrt(weighted_avg(((w_vol * vol + w_vol2 * vol2 + intercept) / target - 1) ** 2, weight)) AS rmspe
FROM both_ways JOIN least_squares_fits USING (problem)
GROUP BY problem, w_vol, w_vol2, intercept
