-- Per rule, the bars that it alone keeps out of the screen, and their mean
-- return over the next 20 rows; 'all' covers the bars that pass.
WITH fl AS (@@_history_flags@@),
fw AS (SELECT dt, code, lead(close, 20) OVER (PARTITION BY code ORDER BY dt) / close - 1 AS fwd FROM stock_bars),
b AS (
    SELECT fw.fwd, list_filter(
        ['r1', 'r2', 'r3', 'r4', 'r5', 'r6', 'r7', 'r8'],
        lambda r, i: NOT coalesce([r1, r2, r3, r4, r5, r6, r7, r8][i], false)
    ) AS failed
    FROM fl JOIN fw ON fw.dt = fl.dt AND fw.code = fl.code
),
per AS (
    SELECT coalesce(failed[1], 'all') AS rule, count(*) AS bars, count(fwd) AS with_fwd, avg(fwd) AS mean_fwd
    FROM b WHERE len(failed) <= 1 GROUP BY 1
)
SELECT n.rule, coalesce(bars, 0) AS bars, coalesce(with_fwd, 0) AS with_fwd, mean_fwd
FROM (VALUES ('r1'), ('r2'), ('r3'), ('r4'), ('r5'), ('r6'), ('r7'), ('r8'), ('all')) n(rule)
LEFT JOIN per ON per.rule = n.rule
