"""Jobs that read the feed and update the warehouse tables. All are safe to rerun."""
