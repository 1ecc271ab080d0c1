"""End-to-end jobs over a folder of tables: each takes ``(spark, base_dir)`` and returns a DataFrame."""
