"""Analytical queries.

Each query has a DataFrame transformation and a named `(spark, data_dir)` entry point that applies
it to the tables in a directory. Queries expressible in SQL also have a DuckDB reference query,
`<name>.sql`, next to the code, which the tests compare results against.
"""
