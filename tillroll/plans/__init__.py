"""Batch reports and jobs.

Each report has two entry points. The transformation, such as ``monthly_revenue(lines)``, maps
DataFrames to a DataFrame with exact decimal amounts. ``run_monthly_revenue(spark, data_dir)`` reads
the source tables, publishes any output and returns amounts as doubles. Where a ``.sql`` file of the
same name sits next to the code, it is the DuckDB reference query used by the tests.
"""
