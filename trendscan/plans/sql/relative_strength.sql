-- rs = ret / index_ret on the latest date both tables share.
WITH d AS (@@daily_returns@@),
e AS (SELECT max(dt) AS e FROM d WHERE index_ret IS NOT NULL)
SELECT d.dt, d.code,
       CASE WHEN isnan(d.ret) THEN 'nan'::DOUBLE
            WHEN d.index_ret = 0 THEN (CASE WHEN d.ret > 0 THEN 'inf'::DOUBLE WHEN d.ret < 0 THEN '-inf'::DOUBLE ELSE 'nan'::DOUBLE END)
            ELSE d.ret / d.index_ret END AS rs
FROM d, e WHERE d.dt = e.e
