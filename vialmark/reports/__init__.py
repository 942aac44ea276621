"""Dashboard charts, the interactive drug report and single-drug lookups."""
