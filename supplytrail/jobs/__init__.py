"""Job entry points taking (spark, tables_dir), with DuckDB statements of their results."""
