"""DataFrame transformations. They do not read sources or write outputs themselves.

Those that measure or reuse an intermediate result materialize it eagerly; see `plotworth.staging`.
"""
