"""End-to-end jobs: each takes (spark, folder of Parquet tables) and returns a DataFrame.

The ``*_SQL`` constants beside the jobs state the same results in DuckDB SQL
over the raw tables (registered as views under their table names); the tests
compare each job with its SQL.
"""
