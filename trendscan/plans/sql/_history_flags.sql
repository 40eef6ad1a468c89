-- The eight rule flags for every stored bar, each date judged on rows up to
-- it; the strength rule ranks the symbols with a bar on that date.
WITH h AS (@@factor_history@@),
rk AS (
    SELECT dt, code, row_number() OVER (PARTITION BY dt ORDER BY rs DESC, code ASC) AS rnk
    FROM h WHERE rs IS NOT NULL AND NOT isnan(rs)
),
fl AS (
    SELECT h.*,
           (close > sma150 AND close > sma200) AS r1,
           (sma150 > sma200) AS r2,
           (sma_momentum > 0::DOUBLE) AS r3,
           (sma50 > sma150 AND sma50 > sma200) AS r4,
           (close > sma50) AS r5,
           (close > low52 * CAST(1.3 AS DOUBLE)) AS r6,
           (close > high52 * CAST(0.75 AS DOUBLE) AND close < high52 * CAST(1.25 AS DOUBLE)) AS r7,
           coalesce(rk.rnk <= 99, false) AS r8
    FROM h LEFT JOIN rk ON rk.dt = h.dt AND rk.code = h.code
)
SELECT *, coalesce(r1 AND r2 AND r3 AND r4 AND r5 AND r6 AND r7 AND r8, false) AS passed FROM fl
