"""Batch queries and jobs, each callable with a SparkSession and a data location.

Each module has a companion ``*_sql`` module with a reference implementation in DuckDB SQL, written
for clarity rather than speed. The tests compare their results.
"""
