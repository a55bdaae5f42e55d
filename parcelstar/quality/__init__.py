"""Data quality checks and audits. Failures are returned as results, not raised as exceptions."""
