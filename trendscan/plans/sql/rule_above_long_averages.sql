-- Symbols for which rule r1 holds on the latest date, with its operands.
SELECT dt, code, close, sma150, sma200 FROM (@@_snapshot_flags@@) x WHERE r1
