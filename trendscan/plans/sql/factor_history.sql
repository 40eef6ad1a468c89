-- Every factor for every stored stock bar (DuckDB dialect).
-- Division follows IEEE: x/0 is +-inf, 0/0 is NaN.
WITH w AS (
    SELECT dt, code, close, high, low,
           row_number() OVER s AS n,
           avg(close) OVER (s ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) AS a50,
           avg(close) OVER (s ROWS BETWEEN 149 PRECEDING AND CURRENT ROW) AS a150,
           avg(close) OVER (s ROWS BETWEEN 199 PRECEDING AND CURRENT ROW) AS a200,
           max(high) OVER (PARTITION BY code ORDER BY dt RANGE BETWEEN INTERVAL 363 DAYS PRECEDING AND CURRENT ROW) AS high52,
           min(low) OVER (PARTITION BY code ORDER BY dt RANGE BETWEEN INTERVAL 363 DAYS PRECEDING AND CURRENT ROW) AS low52,
           lag(close, 20) OVER s - lag(close, 21) OVER s AS sma_momentum,
           lag(close) OVER s AS prev_close
    FROM stock_bars
    WINDOW s AS (PARTITION BY code ORDER BY dt)
),
r AS (
    SELECT *,
           CASE WHEN prev_close IS NULL THEN 0.0
                WHEN prev_close = 0 THEN (CASE WHEN close > 0 THEN 'inf'::DOUBLE WHEN close < 0 THEN '-inf'::DOUBLE ELSE 'nan'::DOUBLE END) - 1
                ELSE close / prev_close - 1 END AS ret
    FROM w
),
ix AS (
    SELECT dt,
           CASE WHEN lag(close) OVER o IS NULL THEN 0.0
                WHEN lag(close) OVER o = 0 THEN (CASE WHEN close > 0 THEN 'inf'::DOUBLE WHEN close < 0 THEN '-inf'::DOUBLE ELSE 'nan'::DOUBLE END) - 1
                ELSE close / lag(close) OVER o - 1 END AS index_ret
    FROM index_bars WHERE code = 'kospi'
    WINDOW o AS (ORDER BY dt)
)
SELECT r.dt, r.code, r.close,
       CASE WHEN n >= 50 THEN a50 END AS sma50,
       CASE WHEN n >= 150 THEN a150 END AS sma150,
       CASE WHEN n >= 200 THEN a200 END AS sma200,
       high52, low52, sma_momentum,
       CASE WHEN ix.index_ret IS NULL THEN NULL
            WHEN isnan(r.ret) THEN 'nan'::DOUBLE
            WHEN ix.index_ret = 0 THEN (CASE WHEN r.ret > 0 THEN 'inf'::DOUBLE WHEN r.ret < 0 THEN '-inf'::DOUBLE ELSE 'nan'::DOUBLE END)
            ELSE r.ret / ix.index_ret END AS rs
FROM r LEFT JOIN ix ON ix.dt = r.dt
