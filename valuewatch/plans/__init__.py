"""Batch jobs.

Each job is a function that takes a Spark session and a data folder and returns a DataFrame. Jobs that write output
also accept `output_dir`, which defaults to a new folder under `spark.checkpoint.dir`.

Each `<jobs>_sql` module is a DuckDB SQL reference implementation of `<jobs>`. The tests compare their results.
"""
