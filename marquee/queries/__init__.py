"""Predefined queries. Each takes (spark, data_dir), reads tables there, and returns a DataFrame.

Queries that write files use a new temporary directory under `spark.checkpoint.dir`, which exists
until the application ends. To keep the files, call the job in `marquee.plans` or
`marquee.streaming` with your own output directory.

Each module has a companion NAME_sql module with equivalent DuckDB SQL for the results that can be
expressed in SQL.
"""
