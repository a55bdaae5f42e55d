"""Pipelines that orchestrate other jobs: the dashboard refresh and the full refresh from files."""
