-- Catch up to today, then the trend screen on the updated tables.
WITH cu AS (@@catch_up@@),
stock_bars AS (SELECT dt, code, open, high, low, close, volume, volume_valued FROM cu WHERE "table" = 'stock_bars'),
index_bars AS (SELECT dt, code, open, high, low, close, volume, volume_valued FROM cu WHERE "table" = 'index_bars')
SELECT * FROM (@@trend_screen@@) t
