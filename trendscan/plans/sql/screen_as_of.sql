-- The trend screen on tables cut at the latest stock date minus 91 days.
WITH cut AS (SELECT max(dt) - INTERVAL 91 DAY AS as_of FROM stock_bars),
stock_bars AS (SELECT * FROM stock_bars WHERE dt <= (SELECT as_of FROM cut)),
index_bars AS (SELECT * FROM index_bars WHERE dt <= (SELECT as_of FROM cut))
SELECT * FROM (@@trend_screen@@) t
