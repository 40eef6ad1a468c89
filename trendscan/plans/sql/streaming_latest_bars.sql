-- The streamed latest landed bars end equal to the batch ones.
SELECT * FROM (@@latest_landed_bars@@) x
