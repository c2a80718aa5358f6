"""Queries and jobs, each a function of (spark, base_dir), and DuckDB statements of their results."""
