-- The streamed fetch statistics end equal to the batch ones.
SELECT * FROM (@@fetch_health@@) x
