"""Spark jobs, organized into one package per domain.

Each package has the same three kinds of module:

- topic modules, with transformations from DataFrames (or a store) to DataFrames;
- `queries`, which runs those transformations on a directory of tables, as `query(spark, data_dir)`;
- `sql`, which provides equivalent DuckDB queries as a reference for the tests.

Composite keys list their most selective column first, such as the account or record before the
facility. Spark sorts by a prefix of the first key and compares whole rows only to break ties.
"""
