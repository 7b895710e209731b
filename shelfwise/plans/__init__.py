"""Named jobs: each reads the service's tables from a folder and returns a DataFrame.

Every job function takes (spark, tables_dir). Where a job's result can be stated in SQL,
the module defining it also holds that SQL (DuckDB dialect, tables as views under their
names) as a constant ending in `_SQL`; the tests compare the two.
"""
