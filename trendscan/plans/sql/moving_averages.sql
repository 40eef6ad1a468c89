-- 50-, 150- and 200-row averages of close on the latest stock date.
SELECT dt, code, sma50, sma150, sma200 FROM (@@factor_snapshot@@) f
