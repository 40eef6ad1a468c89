-- Deleting replaced data changes nothing: the tables are those of one load.
@@ingest_dates@@
