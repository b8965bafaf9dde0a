"""Data collection queries: listings, competition pages, result pages and end-to-end runs."""
