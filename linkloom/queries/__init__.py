"""Built-in queries over a crawl directory of Parquet tables.

Every query is a function of ``(spark, folder)`` that returns a DataFrame. Queries that write data
also take an ``output`` directory, which defaults to a new one under the checkpoint directory.

A constant ending in ``_SQL`` is the reference implementation of the query above it, in DuckDB SQL
over views named after the tables. The tests compare the two results.
"""
