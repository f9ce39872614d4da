"""Continuous jobs over bar objects as they land (Structured Streaming)."""
