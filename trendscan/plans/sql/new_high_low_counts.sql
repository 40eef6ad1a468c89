-- Per stored date: symbols, and bars at their 52-week high or low (halted
-- bars, volume 0, count in neither).
WITH h AS (
    SELECT dt, code, high, low, volume,
           max(high) OVER (PARTITION BY code ORDER BY dt RANGE BETWEEN INTERVAL 363 DAYS PRECEDING AND CURRENT ROW) AS hi,
           min(low) OVER (PARTITION BY code ORDER BY dt RANGE BETWEEN INTERVAL 363 DAYS PRECEDING AND CURRENT ROW) AS lo
    FROM stock_bars
)
SELECT dt, count(*) AS symbols,
       count(*) FILTER (WHERE volume <> 0 AND high = hi) AS new_highs,
       count(*) FILTER (WHERE volume <> 0 AND low = lo) AS new_lows
FROM h GROUP BY dt
