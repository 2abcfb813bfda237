"""Batch jobs, organized into one package per domain.

Each module contains transformations, which take and return DataFrames, and jobs, which take
``(spark, data_dir)``, read the input tables, write any output and return the result. Each package
exports its jobs. Where a job can be expressed in plain SQL, a DuckDB reference query sits next to
it in a ``.sql`` file of the same name, and the tests check the job's output against that query.
"""
