"""Data quality checks for the source, staging and derived tables."""
