"""Queries that analyse store metrics and sales measures."""
