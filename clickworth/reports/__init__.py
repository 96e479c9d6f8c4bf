"""Summaries and rankings of the attribution table."""
