-- One-row returns of every stock bar beside the benchmark's return that day.
-- A return is close / previous close - 1 within its series, 0 on the first
-- row; x/0 is +-inf and 0/0 NaN.
WITH s AS (
    SELECT dt, code, close, lag(close) OVER (PARTITION BY code ORDER BY dt) AS prev
    FROM stock_bars
),
ix AS (
    SELECT dt, close, lag(close) OVER (ORDER BY dt) AS prev
    FROM index_bars WHERE code = 'kospi'
)
SELECT s.dt, s.code,
       CASE WHEN s.prev IS NULL THEN 0.0
            WHEN s.prev = 0 THEN (CASE WHEN s.close > 0 THEN 'inf'::DOUBLE WHEN s.close < 0 THEN '-inf'::DOUBLE ELSE 'nan'::DOUBLE END) - 1
            ELSE s.close / s.prev - 1 END AS ret,
       CASE WHEN ix.dt IS NULL THEN NULL
            WHEN ix.prev IS NULL THEN 0.0
            WHEN ix.prev = 0 THEN (CASE WHEN ix.close > 0 THEN 'inf'::DOUBLE WHEN ix.close < 0 THEN '-inf'::DOUBLE ELSE 'nan'::DOUBLE END) - 1
            ELSE ix.close / ix.prev - 1 END AS index_ret
FROM s LEFT JOIN ix ON ix.dt = s.dt
