-- Pending trading days and price datasets without any valid landed response.
WITH p AS (@@pending_dates@@),
v AS (SELECT DISTINCT dt, dataset FROM (@@_verdicts@@) x WHERE reason IS NULL AND dataset IN ('stock', 'index')),
w AS (SELECT p.dt, d.dataset FROM p CROSS JOIN (VALUES ('stock'), ('index')) d(dataset))
SELECT w.dt, w.dataset, strftime(w.dt, '%Y%m%d') AS request_key FROM w WHERE NOT EXISTS (SELECT 1 FROM v WHERE v.dt = w.dt AND v.dataset = w.dataset)
