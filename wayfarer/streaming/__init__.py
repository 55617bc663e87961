"""Structured Streaming jobs keeping current cell values and the panel up to date."""
