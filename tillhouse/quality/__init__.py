"""Data quality checks: profiling, rule violations, ingestion issues and reconciliation."""
