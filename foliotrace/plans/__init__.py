"""Predefined queries. Each takes ``(spark, data_dir)`` and runs operators or jobs on a directory of tables.

Each module has a ``<module>_sql`` counterpart with equivalent DuckDB reference SQL, and the tests compare
their results. Queries that write output use a new scratch directory; call the functions in
``foliotrace.jobs`` and ``foliotrace.streaming`` to write to a persistent location.
"""
