"""Reporting views and sketch-based estimates."""
