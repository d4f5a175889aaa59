"""Runnable jobs: each reads its tables from a data folder and returns a DataFrame.

Every job has the signature ``job(spark, data_dir, ...) -> DataFrame``.  Jobs
that publish a result also write it, as headerless tab-separated text, into a
fresh folder under the session's shared folder (or a folder the caller names).
"""
