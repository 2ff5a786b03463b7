"""Readers and writers for the student tables, CSV and JSON folders, and shared scratch storage."""
