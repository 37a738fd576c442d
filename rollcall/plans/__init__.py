"""Plans: predefined pipelines, each a function `(spark, data_dir) -> DataFrame`.

See `rollcall.sources.dataset` for the data directory layout. The directory is treated as
read-only: a plan that writes uses a new scratch directory and returns the data read back from it.

A `NAME_SQL` constant next to a plan holds the equivalent DuckDB query, over views named after the
tables. The tests compare each plan's output with this reference query.
"""
