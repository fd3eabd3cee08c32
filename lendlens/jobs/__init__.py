"""Batch jobs that write to the warehouse tables.

Each job takes a `Warehouse` and has a dry-run entry point that takes `(spark, data_dir)`, runs
the job in a sandbox over that directory and returns the data the job wrote.
"""
