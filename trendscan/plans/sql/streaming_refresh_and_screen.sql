-- The trend screen on the tables the streamed load ends with.
WITH cu AS (@@ingest_dates@@),
stock_bars AS (SELECT dt, code, open, high, low, close, volume, volume_valued FROM cu WHERE "table" = 'stock_bars'),
index_bars AS (SELECT dt, code, open, high, low, close, volume, volume_valued FROM cu WHERE "table" = 'index_bars')
SELECT * FROM (@@trend_screen@@) t
