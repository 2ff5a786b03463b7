"""Tests for the cohortstats library."""
