"""Shared test helpers: builders for small inputs and slow but simple reference implementations."""
