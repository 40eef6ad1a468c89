-- The benchmark's own record of every valid index response, as code 'kospi'.
WITH v AS (SELECT * FROM (@@_verdicts@@) x WHERE dataset = 'index' AND reason IS NULL),
e AS (
    SELECT fetch_id, fetched_at, dt, unnest(ea) AS r, generate_subscripts(ea, 1) - 1 AS pos
    FROM (SELECT fetch_id, fetched_at, dt, json_extract(body, '$.output[*]') AS ea FROM v) x
)
SELECT fetch_id, fetched_at, dt, CAST(pos AS INTEGER) AS pos, 'kospi' AS code,
       CAST(replace(json_extract_string(r, '$.OPNPRC_IDX'), ',', '') AS DOUBLE) AS open,
       CAST(replace(json_extract_string(r, '$.HGPRC_IDX'), ',', '') AS DOUBLE) AS high,
       CAST(replace(json_extract_string(r, '$.LWPRC_IDX'), ',', '') AS DOUBLE) AS low,
       CAST(replace(json_extract_string(r, '$.CLSPRC_IDX'), ',', '') AS DOUBLE) AS close,
       CAST(replace(json_extract_string(r, '$.ACC_TRDVOL'), ',', '') AS DOUBLE) AS volume,
       CAST(replace(json_extract_string(r, '$.ACC_TRDVAL'), ',', '') AS DOUBLE) AS volume_valued
FROM e WHERE json_extract_string(r, '$.IDX_NM') = '코스피'
