"""Entry points that run each job against a directory of Parquet tables.

Each function takes ``(spark, data_dir)`` and returns a DataFrame. The directory is never modified:
jobs that change tables work on copies in a scratch warehouse and return the rows read back from it.

Each module has a companion ``<module>_sql`` with equivalent DuckDB SQL, used by the tests.
"""
