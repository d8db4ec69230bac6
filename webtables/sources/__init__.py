"""Stored tables, HTML table scans, fetches and object-store listings."""
