-- Dates on which a symbol enters or leaves the trend screen.
WITH d AS (SELECT dt, row_number() OVER (ORDER BY dt) AS o FROM (SELECT DISTINCT dt FROM stock_bars) s),
p AS (SELECT x.code, d.o FROM (@@screen_every_date@@) x JOIN d ON d.dt = x.dt),
codes AS (SELECT DISTINCT code FROM p),
grid AS (
    SELECT c.code, d.o, d.dt,
           EXISTS (SELECT 1 FROM p WHERE p.code = c.code AND p.o = d.o) AS now_in,
           EXISTS (SELECT 1 FROM p WHERE p.code = c.code AND p.o = d.o - 1) AS was_in
    FROM codes c CROSS JOIN d
)
SELECT dt, code, CASE WHEN now_in THEN 'enter' ELSE 'exit' END AS event
FROM grid WHERE now_in <> was_in
