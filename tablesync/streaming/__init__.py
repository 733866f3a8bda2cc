"""Structured Streaming jobs for the sync and its monitoring."""
