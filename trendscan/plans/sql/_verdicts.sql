-- Every distinct landing row with the first reason it fails (null if valid).
WITH l AS (SELECT DISTINCT fetch_id, dt, dataset, status, body, fetched_at FROM landing),
j AS (
    SELECT l.*,
           CASE WHEN body IS NOT NULL AND json_valid(body) THEN
                CASE WHEN json_type(body) = 'OBJECT' THEN true ELSE false END
           ELSE false END AS is_obj,
           CASE WHEN body IS NOT NULL AND json_valid(body) THEN
                CASE WHEN json_type(body) = 'OBJECT' THEN
                     CASE dataset WHEN 'stock' THEN json_extract(body, '$.OutBlock_1')
                                  WHEN 'index' THEN json_extract(body, '$.output')
                                  WHEN 'holiday' THEN json_extract(body, '$.block1') END
                END
           END AS arr
    FROM l
),
el AS (
    SELECT fetch_id, dataset, unnest(ea) AS e
    FROM (SELECT fetch_id, dataset, json_extract(arr, '$[*]') AS ea FROM j WHERE json_type(arr) = 'ARRAY') x
),
chk AS (
    SELECT fetch_id,
           count(*) FILTER (WHERE dataset <> 'index' OR json_extract_string(e, '$.IDX_NM') = '코스피') AS kept,
           bool_and(
               CASE
                 WHEN dataset = 'stock' THEN
                     coalesce(length(json_extract_string(e, '$.ISU_SRT_CD')) > 0, false)
                     AND coalesce(regexp_full_match(replace(json_extract_string(e, '$.TDD_OPNPRC'), ',', ''), '-?[0-9]+(\.[0-9]+)?'), false)
                     AND coalesce(regexp_full_match(replace(json_extract_string(e, '$.TDD_HGPRC'), ',', ''), '-?[0-9]+(\.[0-9]+)?'), false)
                     AND coalesce(regexp_full_match(replace(json_extract_string(e, '$.TDD_LWPRC'), ',', ''), '-?[0-9]+(\.[0-9]+)?'), false)
                     AND coalesce(regexp_full_match(replace(json_extract_string(e, '$.TDD_CLSPRC'), ',', ''), '-?[0-9]+(\.[0-9]+)?'), false)
                     AND coalesce(regexp_full_match(replace(json_extract_string(e, '$.ACC_TRDVOL'), ',', ''), '-?[0-9]+(\.[0-9]+)?'), false)
                     AND coalesce(regexp_full_match(replace(json_extract_string(e, '$.ACC_TRDVAL'), ',', ''), '-?[0-9]+(\.[0-9]+)?'), false)
                 WHEN dataset = 'index' AND json_extract_string(e, '$.IDX_NM') = '코스피' THEN
                     coalesce(regexp_full_match(replace(json_extract_string(e, '$.OPNPRC_IDX'), ',', ''), '-?[0-9]+(\.[0-9]+)?'), false)
                     AND coalesce(regexp_full_match(replace(json_extract_string(e, '$.HGPRC_IDX'), ',', ''), '-?[0-9]+(\.[0-9]+)?'), false)
                     AND coalesce(regexp_full_match(replace(json_extract_string(e, '$.LWPRC_IDX'), ',', ''), '-?[0-9]+(\.[0-9]+)?'), false)
                     AND coalesce(regexp_full_match(replace(json_extract_string(e, '$.CLSPRC_IDX'), ',', ''), '-?[0-9]+(\.[0-9]+)?'), false)
                     AND coalesce(regexp_full_match(replace(json_extract_string(e, '$.ACC_TRDVOL'), ',', ''), '-?[0-9]+(\.[0-9]+)?'), false)
                     AND coalesce(regexp_full_match(replace(json_extract_string(e, '$.ACC_TRDVAL'), ',', ''), '-?[0-9]+(\.[0-9]+)?'), false)
                 WHEN dataset = 'index' THEN true
                 ELSE
                     coalesce(regexp_full_match(json_extract_string(e, '$.calnd_dd_dy'), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}'), false)
                     AND TRY_CAST(split_part(json_extract_string(e, '$.calnd_dd_dy'), '-', 1) || '-'
                                  || lpad(split_part(json_extract_string(e, '$.calnd_dd_dy'), '-', 2), 2, '0') || '-'
                                  || lpad(split_part(json_extract_string(e, '$.calnd_dd_dy'), '-', 3), 2, '0') AS DATE) IS NOT NULL
               END) AS values_ok
    FROM el GROUP BY fetch_id
)
SELECT j.fetch_id, j.dt, j.dataset, j.status, j.body, j.fetched_at,
       CASE WHEN j.dataset IS NULL OR j.dataset NOT IN ('stock', 'index', 'holiday') THEN 'dataset'
            WHEN j.status IS NULL OR j.status <> 200 THEN 'status'
            WHEN NOT j.is_obj THEN 'not_json'
            WHEN coalesce(chk.kept, 0) = 0 THEN 'no_records'
            WHEN NOT chk.values_ok THEN 'bad_value'
       END AS reason
FROM j LEFT JOIN chk ON chk.fetch_id = j.fetch_id
