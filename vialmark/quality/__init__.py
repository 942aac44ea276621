"""Data profiling and quality checks for the feed and its downstream tables."""
