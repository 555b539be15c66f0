"""Queries that report on sales and loads."""
