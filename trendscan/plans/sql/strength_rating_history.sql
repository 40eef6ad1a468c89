-- The 1-99 rating of rs among the symbols with a bar on each stored date.
WITH d AS (@@daily_returns@@),
r AS (
    SELECT dt, code,
           CASE WHEN index_ret IS NULL THEN NULL
                WHEN isnan(ret) THEN 'nan'::DOUBLE
                WHEN index_ret = 0 THEN (CASE WHEN ret > 0 THEN 'inf'::DOUBLE WHEN ret < 0 THEN '-inf'::DOUBLE ELSE 'nan'::DOUBLE END)
                ELSE ret / index_ret END AS rs
    FROM d
),
k AS (
    SELECT dt, code, rank() OVER (PARTITION BY dt ORDER BY rs ASC) AS rnk, count(*) OVER (PARTITION BY dt) AS n
    FROM r WHERE rs IS NOT NULL AND NOT isnan(rs)
)
SELECT r.dt, r.code, r.rs,
       CAST(CASE WHEN k.rnk IS NULL THEN NULL WHEN k.n = 1 THEN 99 ELSE 1 + (98 * (k.rnk - 1)) // (k.n - 1) END AS INTEGER) AS rating
FROM r LEFT JOIN k ON k.dt = r.dt AND k.code = r.code
