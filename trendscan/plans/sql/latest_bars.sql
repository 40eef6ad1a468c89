-- Stored bars of the table-wide latest date.
SELECT dt, code, open, high, low, close, volume, volume_valued
FROM stock_bars WHERE dt = (SELECT max(dt) FROM stock_bars)
