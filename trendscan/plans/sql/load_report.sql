-- What loading every requested date adds, changes or leaves in both tables.
WITH days AS (SELECT DISTINCT dt FROM landing WHERE dataset IN ('stock', 'index')),
closed AS (SELECT dt FROM days WHERE isodow(dt) > 5 OR dt IN (SELECT holiday FROM (@@decode_holidays@@) h)),
good AS (SELECT DISTINCT dt, dataset FROM (@@_verdicts@@) v WHERE reason IS NULL),
incoming AS (
    SELECT 'stock_bars' AS "table", dt, code, open, high, low, close, volume, volume_valued FROM (@@latest_landed_bars@@) s
    UNION ALL
    SELECT 'index_bars', dt, code, open, high, low, close, volume, volume_valued FROM (
        SELECT *, row_number() OVER (PARTITION BY dt ORDER BY fetched_at DESC, fetch_id DESC, pos DESC) AS rn
        FROM (@@decode_index@@) d
    ) i WHERE rn = 1
),
stored AS (SELECT 'stock_bars' AS "table", * FROM stock_bars UNION ALL SELECT 'index_bars', * FROM index_bars),
compared AS (
    SELECT n."table", n.dt, o.code IS NOT NULL AS known,
           (n.open, n.high, n.low, n.close, n.volume, n.volume_valued)
           = (o.open, o.high, o.low, o.close, o.volume, o.volume_valued) AS same
    FROM incoming n LEFT JOIN stored o ON o."table" = n."table" AND o.dt = n.dt AND o.code = n.code
),
counts AS (
    SELECT "table", dt, count(*) FILTER (NOT known) AS added, count(*) FILTER (known AND NOT same) AS changed,
           count(*) FILTER (known AND same) AS unchanged
    FROM compared WHERE dt NOT IN (SELECT dt FROM closed) GROUP BY ALL
)
SELECT d.dt, t."table",
       CASE WHEN d.dt IN (SELECT dt FROM closed) THEN 'closed' WHEN good.dt IS NULL THEN 'missing' ELSE 'loaded' END AS outcome,
       coalesce(added, 0) AS added, coalesce(changed, 0) AS changed, coalesce(unchanged, 0) AS unchanged
FROM days d CROSS JOIN (VALUES ('stock_bars', 'stock'), ('index_bars', 'index')) t("table", dataset)
LEFT JOIN good ON good.dt = d.dt AND good.dataset = t.dataset
LEFT JOIN counts c ON c.dt = d.dt AND c."table" = t."table"
