"""Readers and writers: API responses, landing files, CSV exports and published tables."""
