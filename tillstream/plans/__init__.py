"""Predefined queries: functions that take `(spark, data_dir)` and return a DataFrame.

`data_dir` contains tables as `<name>.parquet`, either a plain file export or a warehouse written by the jobs.
Plans never modify it. A plan that writes uses a scratch directory under `spark.checkpoint.dir`, which exists for
the lifetime of the application, and returns the data read back from there.
"""
