-- The closed-form weighted fit of target on vol and vol2, for every problem that a query poses.
WITH problems AS (
    SELECT 'mse' AS problem, vol, vol2, target, weight::DOUBLE AS w FROM weighted_training_set
    UNION ALL SELECT 'rmspe', vol, vol2, target, weight / target ** 2 FROM weighted_training_set
    UNION ALL SELECT 'stock ' || stock_id, vol, vol2, target, weight FROM weighted_training_set
    UNION ALL SELECT 'head', vol, vol2, target, 1 FROM tail_split WHERE NOT is_validation
), means AS (
    SELECT problem, count(*) AS n, min(vol) < max(vol) AND min(vol2) < max(vol2) AS both_vary,
           fsum(w * vol) / fsum(w) AS mx, fsum(w * vol2) / fsum(w) AS mz, fsum(w * target) / fsum(w) AS my
    FROM problems GROUP BY problem
), centred AS (
    SELECT problem, n, mx, mz, my,
           fsum(w * (vol - mx) ** 2) AS xx, fsum(w * (vol2 - mz) ** 2) AS zz, fsum(w * (vol - mx) * (vol2 - mz)) AS xz,
           fsum(w * (vol - mx) * (target - my)) AS xy, fsum(w * (vol2 - mz) * (target - my)) AS zy
    FROM problems JOIN means USING (problem) WHERE both_vary GROUP BY ALL
)
SELECT problem, n, xz * xz / (xx * zz) AS squared_correlation,
       (xy * zz - zy * xz) / (xx * zz - xz * xz) AS w_vol,
       (zy * xx - xy * xz) / (xx * zz - xz * xz) AS w_vol2,
       my - w_vol * mx - w_vol2 * mz AS intercept
FROM centred WHERE squared_correlation < 1 - 1e-12
