-- Fetch attempts per requested date and dataset.
WITH v AS (SELECT fetch_id, dt, dataset, fetched_at, reason IS NULL AS valid FROM (@@_verdicts@@) x),
latest AS (
    SELECT dt, dataset, valid FROM (
        SELECT *, row_number() OVER (PARTITION BY dt, dataset ORDER BY fetched_at DESC, fetch_id DESC) AS rn FROM v
    ) y WHERE rn = 1
)
SELECT v.dt, v.dataset, count(DISTINCT v.fetch_id) AS fetches, count(*) FILTER (WHERE v.valid) AS valid_fetches,
       min(v.fetched_at) AS first_fetch, max(v.fetched_at) AS last_fetch, any_value(latest.valid) AS latest_valid
FROM v JOIN latest ON latest.dt = v.dt AND latest.dataset = v.dataset
GROUP BY v.dt, v.dataset
