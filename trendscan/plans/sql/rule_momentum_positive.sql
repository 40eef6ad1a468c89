-- Symbols for which rule r3 holds on the latest date, with its operands.
SELECT dt, code, sma_momentum FROM (@@_snapshot_flags@@) x WHERE r3
