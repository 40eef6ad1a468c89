-- Symbols above their 50-row average among the 20 with the highest mean
-- value traded over 20 rows on the latest date.
WITH v AS (
    SELECT dt, code,
           CASE WHEN count(volume_valued) OVER w = 20 THEN avg(volume_valued) OVER w END AS value_sma20
    FROM stock_bars
    WINDOW w AS (PARTITION BY code ORDER BY dt ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
),
f AS (
    SELECT s.*, v.value_sma20 FROM (@@factor_snapshot@@) s LEFT JOIN v ON v.dt = s.dt AND v.code = s.code
),
rk AS (
    SELECT code, row_number() OVER (ORDER BY value_sma20 DESC, code ASC) AS rnk
    FROM f WHERE value_sma20 IS NOT NULL AND NOT isnan(value_sma20)
)
SELECT f.dt, f.code, f.close, f.sma50, f.value_sma20
FROM f JOIN rk ON rk.code = f.code
WHERE rk.rnk <= 20 AND f.close > f.sma50
