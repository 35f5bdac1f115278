"""Batch jobs. Each public ``*(spark, data_dir)`` function reads the tables
below ``data_dir`` and returns its result as a DataFrame; the DataFrame-level
functions they are built from can be reused on streams or other inputs."""
