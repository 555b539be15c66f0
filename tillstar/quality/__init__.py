"""Data quality checks. Issues are reported but never block a load."""
