"""Jobs over a folder of input tables, each `(spark, data_dir, ...) ->
DataFrame`; the DuckDB statements that restate them (`*_sql` modules); and
the writers that persist their tables."""
