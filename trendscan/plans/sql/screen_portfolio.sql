-- A portfolio that always holds the trend screen's symbols, beside the benchmark.
WITH d AS (SELECT dt, row_number() OVER (ORDER BY dt) AS o FROM (SELECT DISTINCT dt FROM stock_bars) x),
l AS (SELECT d.o, s.code FROM (@@screen_every_date@@) s JOIN d ON d.dt = s.dt),
b AS (SELECT DISTINCT d.o, s.code, s.close FROM stock_bars s JOIN d ON d.dt = s.dt),
h AS (
    SELECT l.o + 1 AS o, count(*) AS held, avg(coalesce(n.close / p.close - 1, 0)) AS ret, count(a.code) AS stay
    FROM l JOIN b p ON p.o = l.o AND p.code = l.code
    LEFT JOIN b n ON n.o = l.o + 1 AND n.code = l.code
    LEFT JOIN l a ON a.o = l.o + 1 AND a.code = l.code
    GROUP BY l.o
),
c AS (SELECT o, count(*) AS listed FROM l GROUP BY o),
e AS (
    SELECT d.dt, d.o, coalesce(h.held, 0) AS held, coalesce(c.listed, 0) - coalesce(h.stay, 0) AS bought,
           coalesce(h.held, 0) - coalesce(h.stay, 0) AS sold, coalesce(h.ret, 0) AS ret,
           (SELECT max_by(i.close, i.dt) FROM index_bars i WHERE i.code = 'kospi' AND i.dt <= d.dt) AS ic
    FROM d LEFT JOIN h ON h.o = d.o LEFT JOIN c ON c.o = d.o
),
q AS (SELECT *, product(1 + ret) OVER (ORDER BY o) AS equity FROM e)
SELECT dt, held, bought, sold, ret, equity, equity / max(equity) OVER (ORDER BY o) - 1 AS drawdown,
       ic / first_value(ic) OVER (ORDER BY o) AS index_equity
FROM q
