"""Queries behind the dashboard's panels and filters."""
