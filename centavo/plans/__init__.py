"""Predefined queries over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

They apply operators and jobs to the tables in ``centavo.sources.tables`` with the standard parameters. Queries that
write output use a new directory under ``spark.checkpoint.dir`` and never modify the data directory.
"""
