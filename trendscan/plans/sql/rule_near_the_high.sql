-- Symbols for which rule r7 holds on the latest date, with its operands.
SELECT dt, code, close, high52 FROM (@@_snapshot_flags@@) x WHERE r7
