-- Symbols passing all eight trend rules on the latest date, with factors.
SELECT dt, code, close, sma50, sma150, sma200, high52, low52, sma_momentum, rs
FROM (@@_snapshot_flags@@) x WHERE passed
