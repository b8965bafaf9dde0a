"""Collect, archive and analyse the results of dog scent-search competitions with Spark."""

__version__ = "0.1.0"
