"""End-to-end jobs over a data folder, each taking ``(spark, data_dir)`` and returning a DataFrame."""
