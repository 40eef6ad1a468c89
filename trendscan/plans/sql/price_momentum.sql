-- close 20 rows back minus close 21 rows back, on the latest stock date.
SELECT dt, code, sma_momentum FROM (@@factor_snapshot@@) f
