"""End-to-end jobs that read sources, apply operators and write any output.

Each job takes ``(spark, data_dir)``. Jobs that write output also take ``output_dir``, which
defaults to a new directory in the cluster's shared workspace. Each module has a ``*_sql``
counterpart with reference DuckDB queries that the tests compare its results against.
"""
