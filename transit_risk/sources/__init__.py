"""Reading the feeds (Parquet and CSV snapshots) and storing tables in a versioned warehouse."""
