"""Column-level transformations."""
