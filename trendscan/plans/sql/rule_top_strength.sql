-- Symbols for which rule r8 holds on the latest date, with its operands.
SELECT dt, code, rs FROM (@@_snapshot_flags@@) x WHERE r8
