-- The ten other symbols whose daily returns correlate most with each symbol's own.
WITH w AS (SELECT DISTINCT dt FROM stock_bars ORDER BY dt DESC LIMIT 250),
r AS (
    SELECT dt, code, ret FROM (@@daily_returns@@) x
    WHERE dt IN (SELECT dt FROM w) AND isfinite(ret) AND code IN (SELECT code FROM stock_bars WHERE dt = (SELECT max(dt) FROM stock_bars))
),
p AS (
    SELECT a.code, b.code AS peer, count(*) AS dates, corr(a.ret, b.ret) AS corr
    FROM r a JOIN r b ON a.dt = b.dt AND a.code <> b.code
    GROUP BY a.code, b.code
    HAVING count(*) >= 200 AND min(a.ret) < max(a.ret) AND min(b.ret) < max(b.ret)
),
k AS (SELECT *, row_number() OVER (PARTITION BY code ORDER BY round(corr, 12) DESC, peer) AS rank FROM p)
SELECT code, peer, CAST(rank AS INTEGER) AS rank, corr, dates FROM k WHERE rank <= 10
