"""Runnable jobs.  Each takes ``(spark, data_dir)``, where ``data_dir`` holds the
input tables as ``NAME.parquet``, and returns a DataFrame.  Jobs that publish
tables write them under the session's shared folder (``session.shared_dir``)
and return what was written."""
