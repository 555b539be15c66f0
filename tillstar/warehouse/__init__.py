"""The persisted star schema and its staging, load and maintenance jobs."""
