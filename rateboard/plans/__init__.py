"""Predefined queries of the form `query(spark, data_dir)` over a directory of input tables.

Each subpackage defines its queries in `queries.py`. Queries expressible in SQL have a SQL file of
the same name alongside, and the tests compare the two. Queries that store or publish data write to
a new directory under the shared directory; for a persistent store, use `rateboard.jobs`.
"""
