"""Named queries over a directory of input tables.

Each query takes a SparkSession and the data directory, and returns a DataFrame. Queries that write
tables also take ``output``, the target workspace, which defaults to a new workspace in the shared
checkpoint directory. Companion ``_sql`` modules define equivalent DuckDB queries for the tests.
"""
