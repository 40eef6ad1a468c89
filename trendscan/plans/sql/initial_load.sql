-- Both tables created from landed responses alone, first through last requested date.
WITH load_days AS (
    SELECT CAST(unnest(generate_series(min(dt), max(dt), INTERVAL 1 DAY)) AS DATE) AS dt FROM landing
),
base_stock AS (SELECT * FROM stock_bars WHERE false),
base_index AS (SELECT * FROM index_bars WHERE false)
SELECT * FROM (@@_load@@) z
