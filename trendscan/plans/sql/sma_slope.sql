-- The 200-row average minus the same average 20 rows earlier, latest date.
WITH w AS (
    SELECT dt, code,
           count(*) OVER s AS n,
           avg(close) OVER (s ROWS BETWEEN 199 PRECEDING AND CURRENT ROW) AS a_now,
           avg(close) OVER (s ROWS BETWEEN 219 PRECEDING AND 20 PRECEDING) AS a_then
    FROM stock_bars
    WINDOW s AS (PARTITION BY code ORDER BY dt)
)
SELECT dt, code, CASE WHEN n >= 220 THEN a_now - a_then END AS sma_slope
FROM w WHERE dt = (SELECT max(dt) FROM stock_bars)
