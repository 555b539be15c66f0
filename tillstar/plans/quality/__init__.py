"""Queries that run data quality checks on warehouse tables."""
