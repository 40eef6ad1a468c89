-- The stock panel after merging every landed bar of a trading day.
SELECT dt, code, open, high, low, close, volume, volume_valued
FROM (@@ingest_dates@@) z WHERE "table" = 'stock_bars'
