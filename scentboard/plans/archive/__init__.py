"""Queries on the result files and the nested archive."""
