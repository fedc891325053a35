"""Structured Streaming jobs and the refresh runner."""
