-- Dates on which the stock table and the benchmark disagree about trading.
WITH s AS (SELECT DISTINCT dt FROM stock_bars),
b AS (SELECT DISTINCT dt FROM index_bars WHERE code = 'kospi')
SELECT dt, 'no_benchmark' AS side FROM s WHERE dt NOT IN (SELECT dt FROM b)
UNION ALL
SELECT dt, 'no_stocks' AS side FROM b WHERE dt NOT IN (SELECT dt FROM s)
