-- The streamed load ends equal to loading every landed date at once.
SELECT * FROM (@@ingest_dates@@) x
