-- Both tables brought up to today from the earlier of their marks.
WITH load_days AS (@@pending_dates@@),
base_stock AS (SELECT * FROM stock_bars),
base_index AS (SELECT * FROM index_bars)
SELECT * FROM (@@_load@@) z
