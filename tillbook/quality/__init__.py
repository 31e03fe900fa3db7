"""Read-only data-quality checks for the exports and staging tables."""
