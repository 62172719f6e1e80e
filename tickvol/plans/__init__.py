"""Predefined queries over a data directory that contains the standard tables as ``<name>.parquet``.

Each query takes ``(spark, folder)`` and returns a DataFrame. Queries that run a job write its output
to the application's scratch directory; call the job directly to keep the output.
"""
