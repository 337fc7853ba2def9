"""Batch jobs over the service's tables; each takes ``(spark, data_dir)``."""
