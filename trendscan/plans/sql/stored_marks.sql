-- Latest stored date of the stock table and of the benchmark series.
SELECT 'stock_bars' AS "table", (SELECT max(dt) FROM stock_bars) AS mark
UNION ALL
SELECT 'index_bars' AS "table", (SELECT max(dt) FROM index_bars WHERE code = 'kospi') AS mark
