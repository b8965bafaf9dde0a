"""Queries for performance by class, breed, judge, handler and organiser, and over time."""
