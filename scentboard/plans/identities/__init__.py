"""Queries for dog name matching and handler relationships."""
