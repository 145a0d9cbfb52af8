"""Structured Streaming jobs over invoice lines and lookups as they arrive."""
