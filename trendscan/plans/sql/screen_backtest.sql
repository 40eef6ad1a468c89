-- Forward return over 20 rows of each day's passing symbols, and the
-- benchmark's own 20-row forward return.
WITH fw AS (
    SELECT dt, code, lead(close, 20) OVER (PARTITION BY code ORDER BY dt) / close - 1 AS fwd
    FROM stock_bars
),
ix AS (
    SELECT dt, lead(close, 20) OVER (ORDER BY dt) / close - 1 AS index_fwd
    FROM index_bars WHERE code = 'kospi'
),
per AS (
    SELECT s.dt, count(*) AS passed, count(fw.fwd) AS with_fwd, avg(fw.fwd) AS mean_fwd
    FROM (@@screen_every_date@@) s JOIN fw ON fw.dt = s.dt AND fw.code = s.code
    GROUP BY s.dt
)
SELECT per.dt, passed, with_fwd, mean_fwd, ix.index_fwd FROM per LEFT JOIN ix ON ix.dt = per.dt
