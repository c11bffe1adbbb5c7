"""Helpers that check a job's result against reference SQL run by DuckDB."""
