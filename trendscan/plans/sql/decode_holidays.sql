-- The union of the holidays listed by all valid holiday responses.
WITH v AS (SELECT * FROM (@@_verdicts@@) x WHERE dataset = 'holiday' AND reason IS NULL),
e AS (SELECT json_extract_string(unnest(json_extract(body, '$.block1[*]')), '$.calnd_dd_dy') AS s FROM v)
SELECT DISTINCT CAST(split_part(s, '-', 1) || '-' || lpad(split_part(s, '-', 2), 2, '0') || '-'
                     || lpad(split_part(s, '-', 3), 2, '0') AS DATE) AS holiday
FROM e
