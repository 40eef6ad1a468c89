"""Jobs: factor computation, screens, analytics, the trading calendar and
ingest. Each job takes DataFrames (or a store) and returns a DataFrame."""
