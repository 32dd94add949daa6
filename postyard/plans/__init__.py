"""Named queries and batch jobs. Each query is a function ``(spark, base_dir)`` that
reads the landed tables under ``base_dir`` and returns a DataFrame; SQL constants
beside a query state the same result for DuckDB and serve as its test oracle."""
