"""End-to-end jobs that read a directory of input tables and produce a result.

A job is a function of `(spark, data_dir)`. Jobs that write their result also take `out_dir`, write to
a named subdirectory of it, and return the table as read back. If `out_dir` is omitted, they write to a
new directory under `spark.checkpoint.dir`.
"""
