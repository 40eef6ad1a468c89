-- 52-week high and low on the latest stock date.
SELECT dt, code, high52, low52 FROM (@@factor_snapshot@@) f
