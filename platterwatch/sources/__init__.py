"""Readers and writers: message topics, CSV exports and reports, and stored tables."""
