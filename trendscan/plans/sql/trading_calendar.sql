-- Every day of the years the landed responses request, marked trading or not.
WITH h AS (@@decode_holidays@@),
r AS (SELECT make_date(year(min(dt)), 1, 1) AS lo, make_date(year(max(dt)), 12, 31) AS hi FROM landing),
d AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS dt FROM r)
SELECT dt,
       NOT (isodow(dt) >= 6 OR dt IN (SELECT holiday FROM h)) AS is_trading,
       CASE WHEN isodow(dt) >= 6 THEN 'weekend' WHEN dt IN (SELECT holiday FROM h) THEN 'holiday' END AS reason
FROM d
