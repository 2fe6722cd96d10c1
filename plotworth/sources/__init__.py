"""Readers for the raw inputs, and writers for tables, layers and tiles."""
