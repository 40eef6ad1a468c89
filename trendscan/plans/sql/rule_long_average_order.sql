-- Symbols for which rule r2 holds on the latest date, with its operands.
SELECT dt, code, sma150, sma200 FROM (@@_snapshot_flags@@) x WHERE r2
