"""The weather models and jobs, composed from the generic operators.

Each module offers DataFrame-to-DataFrame builders and, for each query a
user runs, a job function taking ``(spark, data_dir)`` where ``data_dir``
holds the source tables as ``<name>.parquet``.
"""
