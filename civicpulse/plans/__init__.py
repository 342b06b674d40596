"""Pipelines: cleaned layer, weekly and monthly tables, themes, reports, statistics, loads.

Each plan has a DataFrame-level function (inputs -> output) and a ``*_job(spark, base_dir)``
that reads the raw tables from ``base_dir`` and runs it.
"""
