"""Batch jobs. Each takes ``(spark, source)`` and returns its result as a DataFrame.

``source`` is a directory of input tables, a mapping from table name to path, or a ``Collection``. Jobs that
write data take an ``output`` directory, which defaults to scratch space in the shared directory.

Each module has a companion module of DuckDB queries that serves as a simple reference implementation. The tests
compare the results of the two.
"""
