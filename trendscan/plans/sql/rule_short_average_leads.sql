-- Symbols for which rule r4 holds on the latest date, with its operands.
SELECT dt, code, sma50, sma150, sma200 FROM (@@_snapshot_flags@@) x WHERE r4
