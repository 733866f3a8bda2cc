"""Sync warehouse tables from a help-desk service using Spark."""

__version__ = "0.1.0"
