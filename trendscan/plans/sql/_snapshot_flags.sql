-- The eight rule flags on the factor snapshot (three-valued r1-r7).
WITH f AS (@@factor_snapshot@@),
rk AS (
    SELECT code, row_number() OVER (ORDER BY rs DESC, code ASC) AS rnk
    FROM f WHERE rs IS NOT NULL AND NOT isnan(rs)
),
fl AS (
    SELECT f.*,
           (close > sma150 AND close > sma200) AS r1,
           (sma150 > sma200) AS r2,
           (sma_momentum > 0::DOUBLE) AS r3,
           (sma50 > sma150 AND sma50 > sma200) AS r4,
           (close > sma50) AS r5,
           (close > low52 * CAST(1.3 AS DOUBLE)) AS r6,
           (close > high52 * CAST(0.75 AS DOUBLE) AND close < high52 * CAST(1.25 AS DOUBLE)) AS r7,
           coalesce(rk.rnk <= 99, false) AS r8
    FROM f LEFT JOIN rk ON rk.code = f.code
)
SELECT *, coalesce(r1 AND r2 AND r3 AND r4 AND r5 AND r6 AND r7 AND r8, false) AS passed FROM fl
