"""Named queries over a dataset folder: each is a function ``(spark, data_dir) -> DataFrame``.

A plan applies operators and jobs to the dataset's tables. It never modifies the dataset: job output is written
to a new work folder. Each module has a ``*_sql`` counterpart with equivalent DuckDB queries for the tests.
"""
