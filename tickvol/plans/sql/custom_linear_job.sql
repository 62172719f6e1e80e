-- For each expanding window, the weighted fit of y on x, z and s by elimination, and its pinball loss two blocks on.
WITH spreads AS (
    SELECT book, stock_id, time_id,
           favg(if(isfinite(ask_price2 + bid_price2) AND least(ask_price2, bid_price2) > 0,
                   ask_price2 - bid_price2, 0)) AS s
    FROM tick_returns GROUP BY ALL
), blocks AS (
    SELECT time_id, 7 * (row_number() OVER (ORDER BY time_id) - 1) // count(*) OVER () AS block
    FROM (SELECT DISTINCT time_id FROM weighted_training_set) QUALIFY count(*) OVER () >= 7
), splits AS (
    SELECT range::INT AS split_no FROM range(5)
), sides AS (
    SELECT split_no, if(block <= split_no, 'train', 'test') AS side, stock_id, time_id,
           vol AS x, vol2 AS z, s, target AS y, weight AS w
    FROM weighted_training_set JOIN spreads USING (stock_id, time_id) JOIN blocks USING (time_id), splits
    WHERE book = 'train' AND (block <= split_no OR block = split_no + 2)
    UNION ALL
    SELECT split_no, 'unseen', stock_id, time_id, vol, vol2, s, NULL, NULL
    FROM bucket_volatility JOIN spreads USING (book, stock_id, time_id), splits WHERE book = 'test'
), means AS (
    SELECT split_no, fsum(w * x) / fsum(w) AS mx, fsum(w * z) / fsum(w) AS mz,
           fsum(w * s) / fsum(w) AS ms, fsum(w * y) / fsum(w) AS my
    FROM sides WHERE side = 'train' GROUP BY split_no
), centred AS (
    SELECT split_no, mx, mz, ms, my, fsum(w * x * x) AS raw_xx, fsum(w * z * z) AS raw_zz, fsum(w * s * s) AS raw_ss,
           fsum(w * (x - mx) ** 2) AS xx, fsum(w * (z - mz) ** 2) AS zz, fsum(w * (s - ms) ** 2) AS ss,
           fsum(w * (x - mx) * (z - mz)) AS xz, fsum(w * (x - mx) * (s - ms)) AS xs,
           fsum(w * (z - mz) * (s - ms)) AS zs, fsum(w * (x - mx) * (y - my)) AS xy,
           fsum(w * (z - mz) * (y - my)) AS zy, fsum(w * (s - ms) * (y - my)) AS sy
    FROM sides JOIN means USING (split_no) WHERE side = 'train' GROUP BY ALL
), without_x AS (
    SELECT *, if(xx > 1e-13 * raw_xx, 1 / xx, 0) AS per_x,
           zz - xz * xz * per_x AS zz1, zs - xz * xs * per_x AS zs1, ss - xs * xs * per_x AS ss1,
           zy - xz * xy * per_x AS zy1, sy - xs * xy * per_x AS sy1
    FROM centred
), without_z AS (
    SELECT *, if(zz1 > 1e-13 * raw_zz, 1 / zz1, 0) AS per_z,
           ss1 - zs1 * zs1 * per_z AS ss2, sy1 - zs1 * zy1 * per_z AS sy2
    FROM without_x
), fits AS (
    SELECT *, if(ss2 > 1e-13 * raw_ss, sy2 / ss2, 0) AS w_s,
           (zy1 - zs1 * w_s) * per_z AS w_z, (xy - xz * w_z - xs * w_s) * per_x AS w_x
    FROM without_z
), predicted AS (
    SELECT *, my + w_x * (x - mx) + w_z * (z - mz) + w_s * (s - ms) AS prediction, y - prediction AS miss
    FROM sides JOIN fits USING (split_no) WHERE side != 'train'
)
SELECT split_no, side, stock_id, time_id, s AS mean_spread2,
       sum(w * greatest(0.9 * miss, -0.1 * miss)) OVER own / sum(w) OVER own AS loss, prediction
FROM predicted WINDOW own AS (PARTITION BY split_no)
