-- Symbols for which rule r5 holds on the latest date, with its operands.
SELECT dt, code, close, sma50 FROM (@@_snapshot_flags@@) x WHERE r5
