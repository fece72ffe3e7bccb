"""Batch jobs that read tables from a data directory, compose operators and return a DataFrame.

A job is called as `job(spark, data_dir)`. Jobs that write tables also take `out_dir`, which defaults
to a new directory under `spark.checkpoint.dir`. A job module's `<module>_sql` counterpart holds
independent DuckDB reference queries, and the tests compare the results of the two.
"""
