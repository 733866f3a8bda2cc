"""Storage layer: a warehouse of Parquet tables and scratch space on shared storage."""
