"""Structured Streaming jobs over the live bar feed and landed CSV files."""
