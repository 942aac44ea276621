"""Column expressions for the feed's numbers, dates and text. All run inside the JVM."""
