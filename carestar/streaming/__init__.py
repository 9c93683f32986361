"""Structured Streaming forms of landing, cleaning and summarising arriving files."""
