-- Merged bars that contradict themselves or jump, one row for each problem.
WITH b AS (
    SELECT *, lag(close) OVER (PARTITION BY code ORDER BY dt) AS prev_close FROM (@@upsert_bars@@) u
)
SELECT dt, code, 'range' AS problem, close, prev_close FROM b
WHERE volume > 0 AND (open < low OR open > high OR close < low OR close > high)
UNION ALL
SELECT dt, code, 'halt', close, prev_close FROM b WHERE volume = 0 AND close <> prev_close
UNION ALL
SELECT dt, code, 'jump', close, prev_close FROM b WHERE 100 * abs(close - prev_close) > 30 * prev_close
