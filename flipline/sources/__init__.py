"""Readers for landed data and writers for table snapshots."""
