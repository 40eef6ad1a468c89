-- The 99 strongest symbols by rs on the latest date, with their rank.
WITH f AS (@@factor_snapshot@@)
SELECT * FROM (
    SELECT dt, code, rs, CAST(row_number() OVER (ORDER BY rs DESC, code ASC) AS INTEGER) AS rank
    FROM f WHERE rs IS NOT NULL AND NOT isnan(rs)
) t WHERE rank <= 99
