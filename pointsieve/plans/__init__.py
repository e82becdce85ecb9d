"""Predefined queries. Each takes a SparkSession and a table directory and returns a DataFrame.

The queries run operators and jobs on the tables in ``sources.tables``, using the parameters in
``settings``. Any output is written to a new directory under ``spark.checkpoint.dir``.

Each module has a matching ``<module>_sql`` with brute-force DuckDB SQL reference queries that are
independent of the Spark implementation. The tests compare the Spark results against that SQL.
"""
