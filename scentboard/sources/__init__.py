"""Readers and writers for input tables, the collector's data folder and output tables."""
