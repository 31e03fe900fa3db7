"""Read-only analyses of data quality issues that cleaning does not resolve."""
