-- Runs of consecutive stored dates on which each symbol passes the trend screen.
WITH d AS (SELECT dt, row_number() OVER (ORDER BY dt) AS o FROM (SELECT DISTINCT dt FROM stock_bars) s),
p AS (SELECT x.code, x.dt, d.o FROM (@@screen_every_date@@) x JOIN d ON d.dt = x.dt),
r AS (SELECT code, dt, o, o - row_number() OVER (PARTITION BY code ORDER BY o) AS run FROM p),
runs AS (SELECT code, run, count(*) AS len, max(o) AS end_o, max(dt) AS end_dt FROM r GROUP BY code, run),
latest AS (SELECT max(o) AS o FROM d)
SELECT code,
       CAST(coalesce(max(len) FILTER (WHERE end_o = (SELECT o FROM latest)), 0) AS BIGINT) AS current_run,
       CAST(max(len) AS BIGINT) AS longest_run,
       max(end_dt) AS last_pass
FROM runs GROUP BY code
