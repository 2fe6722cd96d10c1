"""Prepare text corpora for training language models: extract, score, filter, deduplicate and mix.

Each operator is a module that takes and returns DataFrames; `queries` applies them to a directory of
tables. This package depends on the library's shared utilities; nothing else in the library depends on it.
"""
