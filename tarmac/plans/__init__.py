"""The reports and jobs.

Each module holds DataFrame-level functions (taking DataFrames and
parameters), ``run_*`` jobs that read the tables from a folder and call them,
and, where a query's answer can be stated in plain SQL, that SQL as a
constant named ``*_SQL`` which the tests run in DuckDB to cross-check Spark.
"""
