"""The extract, load and sync jobs, composed from sources, operators and tables."""
