"""Predefined queries. Each takes a SparkSession and a directory of Parquet tables, and returns a DataFrame.

Queries write to a scratch directory that lasts until the application ends; the jobs in `plans` take
persistent paths instead. The accompanying `*_sql` modules provide independent reference implementations
in DuckDB SQL, which the tests compare against.
"""
