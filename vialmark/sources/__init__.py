"""Input readers and table storage: Parquet, CSV, JDBC and the session catalog."""
