"""Runnable jobs.

Each job takes a session and the folder that holds the raw tables
(``accounts.parquet``, ``security_events.parquet``, ...), builds its plan from
the operators, and returns the resulting DataFrame.  Jobs that publish tables
or files also write them; their output folder defaults to a place below the
cluster's shared ``spark.checkpoint.dir``.
"""
