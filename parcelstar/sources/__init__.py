"""Data sources and sinks: raw tables, CSV exports and stored tables."""
