-- The factor rows from before the old stock mark, and the increment after it.
SELECT * FROM (@@factor_history@@) f WHERE dt < (SELECT max(dt) FROM stock_bars)
UNION ALL
SELECT * FROM (@@factor_history_increment@@) g
