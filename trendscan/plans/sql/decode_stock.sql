-- One typed bar per record of every valid stock response.
WITH v AS (SELECT * FROM (@@_verdicts@@) x WHERE dataset = 'stock' AND reason IS NULL),
e AS (
    SELECT fetch_id, fetched_at, dt, unnest(ea) AS r, generate_subscripts(ea, 1) - 1 AS pos
    FROM (SELECT fetch_id, fetched_at, dt, json_extract(body, '$.OutBlock_1[*]') AS ea FROM v) x
)
SELECT fetch_id, fetched_at, dt, CAST(pos AS INTEGER) AS pos,
       json_extract_string(r, '$.ISU_SRT_CD') AS code,
       CAST(replace(json_extract_string(r, '$.TDD_OPNPRC'), ',', '') AS DOUBLE) AS open,
       CAST(replace(json_extract_string(r, '$.TDD_HGPRC'), ',', '') AS DOUBLE) AS high,
       CAST(replace(json_extract_string(r, '$.TDD_LWPRC'), ',', '') AS DOUBLE) AS low,
       CAST(replace(json_extract_string(r, '$.TDD_CLSPRC'), ',', '') AS DOUBLE) AS close,
       CAST(replace(json_extract_string(r, '$.ACC_TRDVOL'), ',', '') AS DOUBLE) AS volume,
       CAST(replace(json_extract_string(r, '$.ACC_TRDVAL'), ',', '') AS DOUBLE) AS volume_valued
FROM e
