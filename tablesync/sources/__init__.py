"""Readers for input tables, landed pages and the records they contain."""
