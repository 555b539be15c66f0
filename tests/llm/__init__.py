"""Tests for the corpus operators. All texts, insults, addresses and corrupt files are synthetic test data."""
