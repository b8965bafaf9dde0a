"""Test row builders and result comparison helpers. All names and pages are synthetic."""
