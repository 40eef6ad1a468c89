-- Trading days from the earlier stored mark through today, both inclusive.
WITH h AS (@@decode_holidays@@),
m AS (SELECT least((SELECT max(dt) FROM stock_bars), (SELECT max(dt) FROM index_bars WHERE code = 'kospi')) AS mark),
d AS (SELECT CAST(unnest(generate_series(mark, current_date, INTERVAL 1 DAY)) AS DATE) AS dt FROM m WHERE mark <= current_date)
SELECT dt FROM d WHERE isodow(dt) <= 5 AND dt NOT IN (SELECT holiday FROM h)
