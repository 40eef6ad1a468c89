-- Factor rows on or after the old stock mark, on the caught-up tables.
WITH m AS (SELECT max(dt) AS m FROM stock_bars),
cu AS (@@catch_up@@),
stock_bars AS (SELECT dt, code, open, high, low, close, volume, volume_valued FROM cu WHERE "table" = 'stock_bars'),
index_bars AS (SELECT dt, code, open, high, low, close, volume, volume_valued FROM cu WHERE "table" = 'index_bars')
SELECT * FROM (@@factor_history@@) f WHERE dt >= (SELECT m FROM m)
