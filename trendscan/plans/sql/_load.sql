-- Loads the trading days among load_days into base_stock and base_index
-- (CTEs of the embedding query): the latest landed version of each bar
-- replaces the stored one; every other stored row stays.
WITH h AS (@@decode_holidays@@),
td AS (SELECT DISTINCT dt FROM load_days WHERE isodow(dt) <= 5 AND dt NOT IN (SELECT holiday FROM h)),
s_in AS (
    SELECT dt, code, open, high, low, close, volume, volume_valued
    FROM (@@latest_landed_bars@@) x WHERE dt IN (SELECT dt FROM td)
),
i_in AS (
    SELECT dt, code, open, high, low, close, volume, volume_valued FROM (
        SELECT *, row_number() OVER (PARTITION BY dt ORDER BY fetched_at DESC, fetch_id DESC, pos DESC) AS rn
        FROM (@@decode_index@@) d WHERE dt IN (SELECT dt FROM td)
    ) y WHERE rn = 1
),
s_out AS (
    SELECT * FROM s_in
    UNION ALL
    SELECT b.dt, b.code, b.open, b.high, b.low, b.close, b.volume, b.volume_valued FROM base_stock b
    WHERE NOT EXISTS (SELECT 1 FROM s_in WHERE s_in.dt = b.dt AND s_in.code = b.code)
),
i_out AS (
    SELECT * FROM i_in
    UNION ALL
    SELECT b.dt, b.code, b.open, b.high, b.low, b.close, b.volume, b.volume_valued FROM base_index b
    WHERE NOT EXISTS (SELECT 1 FROM i_in WHERE i_in.dt = b.dt AND i_in.code = b.code)
)
SELECT 'stock_bars' AS "table", * FROM s_out
UNION ALL
SELECT 'index_bars' AS "table", * FROM i_out
