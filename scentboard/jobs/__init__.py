"""End-to-end batch jobs that read input, write output and report skipped data."""
