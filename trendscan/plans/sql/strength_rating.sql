-- 1-99 rating: rank = 1 + number of strictly smaller rs among rated rows.
WITH f AS (@@factor_snapshot@@),
r AS (
    SELECT code, rank() OVER (ORDER BY rs ASC) AS rnk, count(*) OVER () AS n
    FROM f WHERE rs IS NOT NULL AND NOT isnan(rs)
)
SELECT f.dt, f.code, f.rs,
       CAST(CASE WHEN r.rnk IS NULL THEN NULL WHEN r.n = 1 THEN 99 ELSE 1 + (98 * (r.rnk - 1)) // (r.n - 1) END AS INTEGER) AS rating
FROM f LEFT JOIN r ON r.code = f.code
