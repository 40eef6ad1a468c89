-- Symbols for which rule r6 holds on the latest date, with its operands.
SELECT dt, code, close, low52 FROM (@@_snapshot_flags@@) x WHERE r6
