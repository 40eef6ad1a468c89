-- Loads every requested date of the landing table into both stored tables.
WITH load_days AS (SELECT DISTINCT dt FROM landing),
base_stock AS (SELECT * FROM stock_bars),
base_index AS (SELECT * FROM index_bars)
SELECT * FROM (@@_load@@) z
