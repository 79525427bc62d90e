"""End-to-end jobs. Each takes a Spark session and a data directory and returns a DataFrame.

Jobs that write output take their paths as keyword arguments. An omitted path defaults to a new
directory under ``spark.checkpoint.dir`` and is logged. Each job module has a matching ``*_sql``
module with reference queries in DuckDB SQL, which the tests compare the results against.
"""
