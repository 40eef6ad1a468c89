-- Stored dates strictly inside a symbol's history without a bar.
WITH d AS (SELECT DISTINCT dt FROM stock_bars),
span AS (SELECT code, min(dt) AS lo, max(dt) AS hi FROM stock_bars GROUP BY code)
SELECT span.code, d.dt
FROM span JOIN d ON d.dt > span.lo AND d.dt < span.hi
WHERE NOT EXISTS (SELECT 1 FROM stock_bars b WHERE b.code = span.code AND b.dt = d.dt)
