"""Batch jobs: each reads its inputs, composes operators and returns one table.

Jobs that persist tables take an ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. The ``*_sql`` modules provide reference implementations in plain DuckDB
SQL, using brute force where possible, and the tests compare the results.
"""
