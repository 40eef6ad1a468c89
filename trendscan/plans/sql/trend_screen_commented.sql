-- r1, r2, r4-r7, a rising 200-row average and a rating of at least 70.
WITH f AS (@@_snapshot_flags@@),
sl AS (SELECT code, sma_slope FROM (@@sma_slope@@) s),
rt AS (SELECT code, rating FROM (@@strength_rating@@) r)
SELECT f.dt, f.code, f.close, f.sma50, f.sma150, f.sma200, f.high52, f.low52, f.sma_momentum, f.rs, sl.sma_slope, rt.rating
FROM f JOIN sl ON sl.code = f.code JOIN rt ON rt.code = f.code
WHERE f.r1 AND f.r2 AND f.r4 AND f.r5 AND f.r6 AND f.r7 AND sl.sma_slope > 0 AND rt.rating >= 70
