"""Structured Streaming jobs over the flight-status feed and landing segment files."""
