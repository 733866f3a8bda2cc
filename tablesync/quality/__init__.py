"""Data quality checks for landed pages, the change feed and the stored tables."""
