"""Domain queries and batch jobs.

Each module holds DataFrame-level functions (cleaned inputs in, report out)
and ``run_<query>(spark, data_dir)`` entry points that read the raw tables
of a data folder and return the query's DataFrame.  For the queries whose
result SQL can state, an SQL statement sits beside the code as
``<query>.sql`` (DuckDB dialect, over views named after the raw tables), so
tests can check the query on a second engine; see
``tripscope.plans.sql.query_sql``.
"""
