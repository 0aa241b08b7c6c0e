"""Predefined queries over a data folder, each a function of `(spark, data_dir)`.

A plan passes the folder's tables to a job and returns the result. Job output is written to a new
path in the shared folder. Where a result can be expressed in SQL, a constant next to the plan holds
the equivalent DuckDB query, and the tests compare the two.
"""
