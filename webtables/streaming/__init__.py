"""Streams over arriving files: append-only extraction, logs of first rows and deduplicated counts."""
