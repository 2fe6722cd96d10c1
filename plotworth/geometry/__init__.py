"""Vectorized geometry operations on a single Arrow batch, run inside Spark tasks.

This package contains only row-level operations. Operations that combine geometries with each other, with
points or with the grid are Spark joins or aggregations in `plotworth.operators`.
"""
