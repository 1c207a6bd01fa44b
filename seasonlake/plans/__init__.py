"""Named queries. Each takes a SparkSession and a lake's root path, and does not modify the lake.

Each module's ``_sql`` counterpart is a reference implementation in plain DuckDB SQL, written for clarity
rather than scale. The tests compare their results.
"""
