"""Batch jobs.

Every job takes a SparkSession and the study's data directory, and returns a DataFrame. Jobs that
write data also take an ``output`` directory, which defaults to a new one under the shared directory.

Each ``*_sql`` module is a DuckDB SQL reference implementation of its sibling module, used in tests.
"""
