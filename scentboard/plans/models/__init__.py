"""Queries that fit rating, forecasting and clustering models."""
