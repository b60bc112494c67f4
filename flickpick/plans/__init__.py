"""Named jobs over a folder of tables: each takes (spark, data_dir) and returns a DataFrame.

Modules group the jobs by area. Jobs whose result can be stated in SQL carry that
statement as a module constant named after what it computes; the tests run it in
DuckDB over the same Parquet tables and compare.
"""
