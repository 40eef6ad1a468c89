-- Stored values that the latest landed bar would change, field by field.
WITH l AS (@@latest_landed_bars@@),
j AS (
    SELECT s.dt, s.code,
           s.open AS s_open, l.open AS l_open, s.high AS s_high, l.high AS l_high,
           s.low AS s_low, l.low AS l_low, s.close AS s_close, l.close AS l_close,
           s.volume AS s_volume, l.volume AS l_volume, s.volume_valued AS s_vv, l.volume_valued AS l_vv
    FROM stock_bars s JOIN l ON l.dt = s.dt AND l.code = s.code
),
u AS (
    SELECT dt, code, 'open' AS field, s_open AS stored, l_open AS landed FROM j
    UNION ALL SELECT dt, code, 'high', s_high, l_high FROM j
    UNION ALL SELECT dt, code, 'low', s_low, l_low FROM j
    UNION ALL SELECT dt, code, 'close', s_close, l_close FROM j
    UNION ALL SELECT dt, code, 'volume', s_volume, l_volume FROM j
    UNION ALL SELECT dt, code, 'volume_valued', s_vv, l_vv FROM j
)
SELECT * FROM u WHERE stored IS DISTINCT FROM landed
