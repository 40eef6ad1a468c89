-- Bars per symbol on the latest date and which row-counted factors it has.
SELECT (SELECT max(dt) FROM stock_bars) AS dt, code, count(*) AS bars, min(dt) AS first_dt,
       count(*) >= 50 AS has_sma50, count(*) >= 150 AS has_sma150, count(*) >= 200 AS has_sma200,
       count(*) >= 22 AS has_momentum
FROM stock_bars GROUP BY code
HAVING max(dt) = (SELECT max(dt) FROM stock_bars)
