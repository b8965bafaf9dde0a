"""Queries that run a streaming job over all available input."""
