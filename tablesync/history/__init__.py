"""Change history that would otherwise be lost when rows are overwritten or deleted."""
