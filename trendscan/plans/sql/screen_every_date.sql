-- The trend screen on every stored date.
SELECT dt, code, rs FROM (@@_history_flags@@) x WHERE passed
