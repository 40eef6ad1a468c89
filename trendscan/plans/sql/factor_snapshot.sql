-- The eight factors on the table-wide latest stock date (DuckDB dialect).
SELECT * FROM (@@factor_history@@) h
WHERE h.dt = (SELECT max(dt) FROM stock_bars)
