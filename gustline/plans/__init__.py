"""Whole jobs. Each takes ``(spark, data_dir)``, where ``data_dir`` holds the
input tables as ``<name>.parquet``, and returns its result as a DataFrame.
Jobs that write tables put them under the shared folder named by
``spark.checkpoint.dir``."""
