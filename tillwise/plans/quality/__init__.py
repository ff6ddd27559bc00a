"""Data quality checks for the raw sources."""
