-- Per (dt, code), the landed stock bar of the latest fetch.
SELECT dt, code, open, high, low, close, volume, volume_valued, fetch_id, fetched_at FROM (
    SELECT *, row_number() OVER (PARTITION BY dt, code ORDER BY fetched_at DESC, fetch_id DESC, pos DESC) AS rn
    FROM (@@decode_stock@@) d
) x WHERE rn = 1
