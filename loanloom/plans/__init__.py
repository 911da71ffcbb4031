"""Job entry points. Each takes a SparkSession and a data directory and returns a DataFrame.

Jobs that also write tables, reports or fitted state accept an `output_dir`, which defaults to a
new directory under `spark.checkpoint.dir`. The `sql` package contains independent DuckDB SQL
implementations of many jobs, which the tests compare with the Spark results.
"""
