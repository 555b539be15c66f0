"""Queries that run the warehouse's jobs."""
