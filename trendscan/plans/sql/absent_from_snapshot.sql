-- Symbols with history but no bar on the latest date.
SELECT code, max(dt) AS last_dt, count(*) AS bars FROM stock_bars GROUP BY code
HAVING max(dt) < (SELECT max(dt) FROM stock_bars)
