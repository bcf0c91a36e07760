"""Batch reports and table maintenance.

Each job is a DataFrame transformation, followed by a `run_...(spark, data_dir)` entry point that
applies it to the tables in a data directory. Each module has a companion `..._sql` module with
equivalent DuckDB queries, which the tests use as a reference implementation.
"""
