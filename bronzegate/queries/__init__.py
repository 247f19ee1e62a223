"""Built-in jobs and reports on the trade data. Each takes a Spark session and the input data directory.

Jobs that write tables use a new lakehouse under ``spark.checkpoint.dir`` and return the data read
back from it, so the input is never modified. Where a result can be expressed in SQL, ``sql/`` has a DuckDB
reference query of the same name, and the tests compare the two results.
"""
