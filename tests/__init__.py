"""Tests for the scentboard library."""
